"""Batch loading of uploaded CSV export files into raw sale rows.

A file is good when its first record is the expected header and every other
record has exactly the 50 fields.  A batch loads only when all its files are
good; rows of a loaded batch are numbered in arrival order of batches, then
file position in the batch, then record position in the file.  A ledger of loaded
batches lets each one enter the raw table once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import SALE_COLUMNS
from dimforge.operators.keys import with_dense_key
from dimforge.sources.builds import Build
from dimforge.sources.csv_files import CORRUPT_COLUMN, read_csv_records, write_bodies
from dimforge.sources.storage import materialize, scratch_path
from dimforge.sources.tables import RAW_TABLE, read_upload_files

# Batches per bucket when numbering loaded rows (at most 4,000 rows a batch).
BATCHES_PER_BUCKET = 256
#: Tables beside the raw one: every loaded row with its file and batch, the ledger of batches, and refused files.
LOADED_ROWS, LEDGER, REJECTED = "loaded_rows", "loaded_batches", "rejected_files"


def parse_upload_files(spark: SparkSession, files: DataFrame, work_dir: str) -> DataFrame:
    """All records of all uploaded files: file_id, record_no (0 = header
    line), the 50 fields and the malformed-record marker."""
    folder = f"{work_dir}/bodies"
    write_bodies(files, folder)
    records = read_csv_records(spark, folder)
    # Files hold at most a few thousand records, so this window is small per file.
    position = F.row_number().over(Window.partitionBy("file_id").orderBy("_seq")) - 1
    # The id comes from folder names, where Spark takes small numbers for ints.
    return records.withColumns(
        {"record_no": position.cast("int"), "file_id": F.col("file_id").cast("bigint")}
    ).drop("_seq")


def file_verdicts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: good or not, and why."""
    header_ok = F.lit(True)
    for c in SALE_COLUMNS:
        header_ok = header_ok & F.col(c).eqNullSafe(F.lit(c))
    per_file = records.groupBy("file_id").agg(
        F.max(F.when(F.col("record_no") == 0, header_ok & F.col(CORRUPT_COLUMN).isNull()))
        .alias("header_ok"),
        F.count_if((F.col("record_no") > 0) & F.col(CORRUPT_COLUMN).isNotNull()).alias("bad_records"),
    )
    joined = files.select("file_id", "batch_id", "file_name", "load_order", "arrived_at").join(
        per_file, "file_id", "left"
    )
    reason = (
        F.when(F.col("header_ok").isNull(), F.lit("empty file"))
        .when(~F.col("header_ok"), F.lit("header does not name the 50 sale columns"))
        .when(F.col("bad_records") > 0, F.lit("records without exactly 50 fields"))
    )
    return joined.withColumn("reason", reason).withColumn("good", F.col("reason").isNull())


def load_upload_batches(build: Build, files: DataFrame) -> DataFrame:
    """Append the rows of new good batches to the raw table of ``build``; returns the rejected files.

    A batch in the ledger is not read again, even if it was withdrawn since.  Row numbers
    continue from the highest in the raw table.  Values are kept verbatim.
    Nothing is live before the build is committed.
    """
    spark = build.spark
    if LEDGER in build.segments:
        files = files.join(build.read(LEDGER).select("batch_id"), "batch_id", "left_anti")
    bodies = scratch_path(spark, "uploads", build.run)
    records = materialize(spark, parse_upload_files(spark, files, bodies), "upload_records").df
    verdicts = file_verdicts(files, records)
    batches = verdicts.groupBy("batch_id").agg(
        F.min(F.col("good").cast("int")).alias("batch_good"),
        F.min("arrived_at").alias("batch_arrival"),
    )
    rejected = verdicts.join(batches, "batch_id").where(F.col("batch_good") == 0).select(
        "batch_id", "file_id", "file_name", "good", F.coalesce("reason", F.lit("batch has a bad file")).alias("reason")
    )
    rejected, _ = build.write(REJECTED, rejected)
    good_batches = batches.where(F.col("batch_good") == 1)
    # Batches numbered by arrival; a bucket holds a bounded number of batches.
    batch_seq = with_dense_key(
        good_batches, "batch_seq", ["batch_arrival", "batch_id"],
        F.date_trunc("day", F.col("batch_arrival")),
    )
    rows = (
        records.where(F.col("record_no") > 0)
        .join(verdicts.select("file_id", "batch_id", "load_order"), "file_id")
        .join(batch_seq.select("batch_id", "batch_seq"), "batch_id")
    )
    last = build.read(RAW_TABLE).agg(F.max("source_row_id")).first()[0] if RAW_TABLE in build.segments else 0
    numbered = with_dense_key(
        rows,
        "source_row_id",
        ["batch_seq", "load_order", "record_no"],
        F.floor(F.col("batch_seq") / BATCHES_PER_BUCKET),
        start=(last or 0) + 1,
        key_type="bigint",
    )
    loaded = materialize(spark, numbered.select("batch_id", "file_id", "record_no", "source_row_id", *SALE_COLUMNS), "loaded").df
    build.add(RAW_TABLE, loaded.select("source_row_id", *SALE_COLUMNS))
    build.add(LOADED_ROWS, loaded.select("batch_id", "file_id", "record_no", "source_row_id"))
    build.add(LEDGER, good_batches.select("batch_id", "batch_arrival"))
    return rejected


def load_uploads(spark: SparkSession, files: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Load new batches of ``files`` into the raw table under ``target``.

    Returns every row that uploads brought, with its file and its record there, and the rejected files.
    """
    build = Build.upon(spark, target)
    rejected = load_upload_batches(build, files)
    build.commit()
    places = build.read(LOADED_ROWS).select("file_id", "record_no", "source_row_id")
    loaded = places.join(build.read(RAW_TABLE), "source_row_id")
    return loaded.select("file_id", "record_no", "source_row_id", *SALE_COLUMNS), rejected


def load_sale_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the uploaded export files batch by batch into raw sale rows."""
    target = target or scratch_path(spark, "uploads", uuid.uuid4().hex)
    return load_uploads(spark, read_upload_files(spark, data_dir), target)[0]
