"""Constraint audits: uniqueness, not-null and referential integrity.

Parquet enforces no constraints, so each is an aggregation that returns the
violations.  All of them aggregate before they join: a foreign key column is
first reduced to its distinct values with counts, so checking a billion-row
fact against a dimension shuffles one row per distinct key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` (all non-NULL) that occur more than once.

    Columns: column_names (joined with ','), value (texts joined with '|'),
    occurrences.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    counts = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(",".join(cols)).alias("column_names"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("value"),
        F.col("occurrences").cast("bigint"),
    )


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, null_count) for each column, from a single pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    )
    return agg.select(pairs.alias("p")).select(
        "p.column_name", F.col("p.null_count").cast("bigint").alias("null_count")
    )


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: the number of child rows whose non-NULL ``fk`` has no parent."""
    per_value = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = parent.select(F.col(key).alias("_pk"))
    missing = per_value.join(parents, per_value["_fk"] == parents["_pk"], "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_count"))
