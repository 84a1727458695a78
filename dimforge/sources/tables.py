"""Readers for the staged sales tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.functions.columns import SALE_COLUMNS

RAW_TABLE = "pet_sales_raw"
DELTA_TABLE = "pet_sales_delta"
UPLOAD_TABLE = "sale_upload_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged sales table: ``source_row_id`` and the 50 text columns."""
    return read_table(spark, data_dir, RAW_TABLE).select("source_row_id", *SALE_COLUMNS)


def read_delta_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines that arrived after the staged load, with ``received_at``."""
    return read_table(spark, data_dir, DELTA_TABLE).select(
        "source_row_id", *SALE_COLUMNS, "received_at"
    )


def read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_TABLE)
