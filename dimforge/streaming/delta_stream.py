"""Structured Streaming jobs over arriving sale lines.

Arriving lines land as Parquet files in a folder; each job reads that folder
as a stream and applies every micro-batch with ``foreachBatch``.  Running
totals live in published tables (see ``sources.storage``): a micro-batch
merges its own totals into the current version and publishes the result
under the batch's epoch label.  A replayed epoch finds its label already
published and changes nothing, so together with the stream checkpoint a
restart neither loses nor doubles a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimforge.functions.columns import SALE_COLUMNS, clean, to_date, to_decimal, to_int
from dimforge.plans.entities import STAR_STORE
from dimforge.plans.warehouse import append_star
from dimforge.sources.storage import (
    append_segment,
    current_version,
    publish,
    read_published,
    segment_labels,
)

# Days after its sale date before which a line counts as on time; a day's
# totals are final once the stream clock has passed this many days after it.
LATENESS_DAYS = 8


def sale_lines_stream(
    spark: SparkSession, landing_dir: str, schema, files_per_trigger: int = 1
) -> DataFrame:
    """Arriving sale lines: Parquet files under ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def lenient_measures(df: DataFrame) -> DataFrame:
    """Typed sale date, quantity and total (lenient) next to the input columns."""
    return df.select(
        "*",
        to_date(clean("sale_date")).alias("_sale_date"),
        to_int(clean("sale_quantity")).alias("_qty"),
        to_decimal(clean("sale_total_price"), 18, 2).alias("_total"),
    )


def _epoch_label(epoch_id: int) -> str:
    return f"epoch{epoch_id:012d}"


def merge_totals(
    spark: SparkSession,
    target: str,
    name: str,
    batch_totals: DataFrame,
    keys: list[str],
    label: str,
) -> None:
    """Add ``batch_totals`` (keys, sales_count, items_sold, revenue) into the
    published table ``name`` and publish the result under ``label``."""
    if current_version(spark, target, name) == label:
        return
    if current_version(spark, target, name) is None:
        merged = batch_totals
    else:
        merged = (
            read_published(spark, target, name)
            .select(*keys, "sales_count", "items_sold", "revenue")
            .unionByName(batch_totals)
            .groupBy(*keys)
            .agg(
                F.sum("sales_count").alias("sales_count"),
                F.sum("items_sold").alias("items_sold"),
                F.sum("revenue").alias("revenue"),
            )
        )
    out = merged.select(
        *keys,
        F.col("sales_count").cast("bigint"),
        F.col("items_sold").cast("bigint"),
        F.col("revenue").cast("decimal(28,2)"),
    )
    publish(spark, out, target, name, label)


def totals(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("_qty").alias("items_sold"),
        F.sum("_total").alias("revenue"),
    )


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .start()
    )


def monthly_revenue_stream(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Upsert totals per (sale_year, sale_month) of arriving lines into
    ``target/monthly_totals``; undated lines form the NULL month."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        typed = lenient_measures(batch)
        g = totals(
            typed,
            [
                F.year("_sale_date").cast("int").alias("sale_year"),
                F.month("_sale_date").cast("int").alias("sale_month"),
            ],
        )
        merge_totals(spark, target, "monthly_totals", g, ["sale_year", "sale_month"],
                     _epoch_label(epoch_id))

    return _start(stream, handle, checkpoint, "monthly_revenue")


def daily_revenue_stream(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Daily totals of on-time lines; late or undated lines go to ``late_rows``.

    A line is on time when it arrives before midnight starting its sale
    date's eighth day after.  ``daily_totals`` carries ``final``: true once
    the stream clock (latest arrival so far) has passed that bound, after
    which no on-time line can change the day.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        label = _epoch_label(epoch_id)
        typed = lenient_measures(batch)
        deadline = F.date_add(F.col("_sale_date"), LATENESS_DAYS).cast("timestamp_ntz")
        on_time = F.col("_sale_date").isNotNull() & (F.col("received_at") < deadline)
        typed = typed.withColumn("_on_time", F.coalesce(on_time, F.lit(False)))
        if label not in segment_labels(spark, target, "late_rows"):
            late = typed.where(~F.col("_on_time")).select("source_row_id", *SALE_COLUMNS, "received_at")
            append_segment(spark, late, target, "late_rows", label)
        if current_version(spark, target, "daily_totals") == label:
            return
        clock = batch.agg(F.max("received_at").alias("clock"))
        g = totals(typed.where(F.col("_on_time")), [F.col("_sale_date").alias("sale_date")])
        if current_version(spark, target, "daily_totals") is not None:
            prev = read_published(spark, target, "daily_totals")
            clock = prev.select(F.col("clock")).union(clock).agg(F.max("clock").alias("clock"))
            g = (
                prev.select("sale_date", "sales_count", "items_sold", "revenue")
                .unionByName(g)
                .groupBy("sale_date")
                .agg(
                    F.sum("sales_count").alias("sales_count"),
                    F.sum("items_sold").alias("items_sold"),
                    F.sum("revenue").alias("revenue"),
                )
            )
        out = g.crossJoin(F.broadcast(clock)).select(
            "sale_date",
            F.col("sales_count").cast("bigint"),
            F.col("items_sold").cast("bigint"),
            F.col("revenue").cast("decimal(28,2)"),
            "clock",
            (F.col("clock") >= F.date_add("sale_date", LATENESS_DAYS).cast("timestamp_ntz")).alias(
                "final"
            ),
        )
        publish(spark, out, target, "daily_totals", label)

    return _start(stream, handle, checkpoint, "daily_revenue")


def store_totals(lines: DataFrame) -> DataFrame:
    """Totals per store natural key of lines that name a store."""
    typed = lenient_measures(lines).withColumn("store_natural_key", STAR_STORE.natural_key_expr())
    return totals(typed.where(F.col("store_natural_key").isNotNull()), ["store_natural_key"])


def seed_store_totals(spark: SparkSession, raw: DataFrame, target: str) -> None:
    """Starting store totals from the staged raw table, unless there are totals already."""
    if current_version(spark, target, "store_totals") is not None:
        return
    merge_totals(spark, target, "store_totals", store_totals(raw), ["store_natural_key"], "seed")


def store_revenue_stream(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Upsert running totals per store natural key into ``target/store_totals``."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_totals(spark, target, "store_totals", store_totals(batch), ["store_natural_key"],
                     _epoch_label(epoch_id))

    return _start(stream, handle, checkpoint, "store_revenue")


def fact_append_stream(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Add every arriving line to the star model under ``target``: new members to its dimensions, then its fact.

    Each micro-batch goes live whole and bears its number, so one that is repeated after a stop changes nothing.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        label = _epoch_label(epoch_id)
        if label not in segment_labels(spark, target, "fact_sales"):
            append_star(spark, batch.select("source_row_id", *SALE_COLUMNS), target, label)

    return _start(stream, handle, checkpoint, "fact_append")


def run_until_drained(query: StreamingQuery) -> None:
    """Process every file available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()

