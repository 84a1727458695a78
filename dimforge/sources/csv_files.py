"""CSV sales exports read with Spark's own CSV reader.

Export files have a header naming the 50 sale columns, a comma delimiter,
``"`` quotes with doubled quotes inside, quoted fields that may span lines,
and LF or CRLF line ends.  An empty unquoted field is NULL and an empty
quoted field is ``''``.  With ``multiLine`` a file is parsed by one task from
start to end, so records come out in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimforge.functions.columns import SALE_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"
# The reader maps its null marker to NULL after parsing.  An unquoted empty
# field parses to the marker, a quoted empty field to ``''``; a marker that
# no export contains keeps the two apart.
NULL_MARKER = "\u0000"


def sale_schema(with_corrupt: bool = False) -> StructType:
    fields = [StructField(c, StringType(), True) for c in SALE_COLUMNS]
    if with_corrupt:
        fields.append(StructField(CORRUPT_COLUMN, StringType(), True))
    return StructType(fields)


def _reader(spark: SparkSession, schema: StructType, mode: str):
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", NULL_MARKER)
        .option("mode", mode)
    )


def read_sales_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read export files strictly: the header must name the 50 columns in
    order, and any malformed record fails the read."""
    return (
        _reader(spark, sale_schema(), "FAILFAST")
        .option("header", True)
        .option("enforceSchema", False)
        .csv(paths)
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of every file under ``path`` (header included), in file
    order, with the malformed ones marked in ``_corrupt_record``.

    Adds ``_seq``, increasing within a file in record order.
    """
    df = (
        _reader(spark, sale_schema(with_corrupt=True), "PERMISSIVE")
        .option("header", False)
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .csv(path)
    )
    return df.withColumn("_seq", F.monotonically_increasing_id())


def write_bodies(files: DataFrame, path: str, id_col: str = "file_id", body_col: str = "body") -> None:
    """Write each file body stored in a table as its own text file under
    ``path/<id_col>=<id>/``, so the CSV reader can parse it."""
    files.select(id_col, body_col).write.partitionBy(id_col).mode("errorifexists").text(path)
