"""Relational databases as sources and sinks over JDBC.

Reads are split into ``partitions`` range scans of a numeric column, so a
large table is read by many tasks instead of one; the bounds come from one
``min``/``max`` query when not given.  Writes replace or append a table in
batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    partitions: int = 1,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Read ``table``; with ``partition_column``, as ``partitions`` range scans."""
    props = dict(properties or {})
    if partition_column is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        lower_bound = int(bounds["lo"] or 0) if lower_bound is None else lower_bound
        upper_bound = int(bounds["hi"] or 0) if upper_bound is None else upper_bound
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound + 1,
        numPartitions=partitions,
        properties=props,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
    create_table_options: str | None = None,
) -> None:
    """Write ``df`` to ``table``; ``mode`` is overwrite or append."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=dict(properties or {}))


def copy_tables_over_jdbc(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None
) -> None:
    """Write warehouse tables or marts to a database, in the given order."""
    for name, df in tables.items():
        write_jdbc(df, url, name, properties)
