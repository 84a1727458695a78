"""From uploaded files to the reports in one build, and back.

The raw table, the star model and the marts under a target folder change
together: a load that fails, or a batch with a malformed file, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import SALE_COLUMNS
from dimforge.plans.ingest import LEDGER, LOADED_ROWS, load_upload_batches
from dimforge.plans.star import build_star
from dimforge.plans.warehouse import write_marts
from dimforge.sources.builds import Build
from dimforge.sources.storage import scratch_path
from dimforge.sources.tables import RAW_TABLE, read_upload_files, table_path

WITHDRAWN = "withdrawn_batches"


def _rebuild_reports(build: Build) -> DataFrame:
    """Rebuild the star model and the marts over the raw table of ``build``; returns the marts' totals."""
    raw = build.read(RAW_TABLE).select("source_row_id", *SALE_COLUMNS)
    return write_marts(build, build_star(build.spark, raw, build.write))


def refresh_marts_from_uploads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load new upload batches into the raw table, rebuild the star model and replace the six marts.

    The first refresh of a ``target`` starts from the staged raw table, whose
    files are used where they lie.  Each batch is loaded once, so running it
    again gives the same marts.
    """
    build = Build.upon(spark, target or scratch_path(spark, "refresh", uuid.uuid4().hex))
    if RAW_TABLE not in build.segments:
        build.take(RAW_TABLE, table_path(data_dir, RAW_TABLE))
    load_upload_batches(build, read_upload_files(spark, data_dir))
    totals = _rebuild_reports(build)
    build.commit()
    return totals


def last_loaded_batch(build: Build) -> int | None:
    """The batch whose rows were numbered last, of those still in the raw table."""
    row = build.read(LOADED_ROWS).agg(F.max_by("batch_id", "source_row_id")).first()
    return row[0]


def withdraw_batch(spark: SparkSession, target: str, totals: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Take a batch, the last one unless another is named, out of the raw table, the star model and the marts.

    ``totals`` are the marts' present ones.  Other rows keep their number, and the batch stays in the
    ledger, so no later refresh loads it again.  Returns mart_name, rows_before,
    rows_after, revenue_before and revenue_after.
    """
    build = Build.upon(spark, target)
    batch_id = last_loaded_batch(build) if batch_id is None else batch_id
    after = totals
    if batch_id is not None:
        loaded = build.read(LOADED_ROWS)
        gone = loaded.where(F.col("batch_id") == batch_id).select("source_row_id")
        segments = build.segments[RAW_TABLE]
        uploads = [s for s in segments if "/" not in s]  # staged files lie elsewhere and stay
        appended = Build(spark, target, build.run, {RAW_TABLE: uploads}).read(RAW_TABLE)
        build.segments[RAW_TABLE] = [s for s in segments if s not in uploads]
        build.add(RAW_TABLE, appended.join(gone, "source_row_id", "left_anti"))
        build.write(LOADED_ROWS, loaded.where(F.col("batch_id") != batch_id))
        build.add(WITHDRAWN, build.read(LEDGER).where(F.col("batch_id") == batch_id))
        after = _rebuild_reports(build)
        build.commit()
    return totals.select("mart_name", F.col("row_count").alias("rows_before"), F.col("revenue_total").alias("revenue_before")).join(
        after.select("mart_name", F.col("row_count").alias("rows_after"), F.col("revenue_total").alias("revenue_after")), "mart_name"
    ).select("mart_name", "rows_before", "rows_after", "revenue_before", "revenue_after")


def withdraw_upload_batch(spark: SparkSession, data_dir: str, target: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Refresh the marts from all uploads, then withdraw one batch and compare the marts with and without it."""
    target = target or scratch_path(spark, "refresh", uuid.uuid4().hex)
    totals = refresh_marts_from_uploads(spark, data_dir, target)
    return withdraw_batch(spark, target, totals, batch_id)
