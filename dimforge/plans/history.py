"""Versions of an entity's attributes over time, from every row that states them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.plans.entities import STAR_CUSTOMER
from dimforge.sources.tables import read_delta_sales, read_raw_sales

CUSTOMER_STATE = (
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_country",
    "customer_postal_code",
)
#: Raw rows whose runs are found together; delta rows are taken by the hour of their arrival.
ROWS_PER_STRETCH = 1_000_000


def merge_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbouring runs of equal ``state`` inside each group of ``within``.

    ``first`` and ``last`` are the positions where a run begins and ends; runs
    of one group do not overlap.  ``version`` numbers the joined runs from 1.
    """
    in_order = Window.partitionBy(*within).orderBy("first")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    return (
        runs.withColumn("_changed", changed.cast("int"))
        .withColumn("version", F.sum("_changed").over(in_order).cast("int"))
        .groupBy(*within, "version", "state")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def customer_versions(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """One row per version of a customer's attributes, raw rows first, then the delta as it arrived.

    Runs are found in stretches of the load order before a customer's stretches
    meet, so a customer with a large share of the rows is not one task's work.
    """
    key = STAR_CUSTOMER.natural_key
    arrival = delta.schema["received_at"].dataType
    attributes = {a.name: a.expr(strict=False) for a in STAR_CUSTOMER.attributes}

    def stated(rows: DataFrame, part: int, received_at: F.Column, stretch: F.Column) -> DataFrame:
        place = F.struct(F.lit(part).alias("part"), received_at.alias("at"), F.col("source_row_id").alias("id"))
        return rows.select(
            STAR_CUSTOMER.natural_key_expr().alias(key),
            F.concat(F.lit(f"{part}:"), stretch.cast("string")).alias("stretch"),
            F.struct(*[attributes[c].alias(c) for c in CUSTOMER_STATE]).alias("state"),
            place.alias("first"),
            place.alias("last"),
        ).where(F.col(key).isNotNull())

    rows = stated(
        raw, 0, F.lit(None).cast(arrival), F.floor(F.col("source_row_id") / ROWS_PER_STRETCH)
    ).unionByName(stated(delta, 1, F.col("received_at"), F.date_trunc("hour", "received_at")))
    versions = merge_runs(merge_runs(rows, [key, "stretch"]).drop("version", "stretch"), [key])
    following = F.lead("version").over(Window.partitionBy(key).orderBy("version"))
    return versions.select(
        key,
        "version",
        "state.*",
        F.col("first.id").alias("first_source_row_id"),
        F.col("last.id").alias("last_source_row_id"),
        following.isNull().alias("is_current"),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every customer's attributes over the raw table and the delta."""
    return customer_versions(read_raw_sales(spark, data_dir), read_delta_sales(spark, data_dir))
