"""First-row-per-key and exact-duplicate detection.

Both are expressed as aggregations rather than windows.  An aggregation
combines rows map-side before the shuffle, so a key that holds a third of
all rows leaves each map task as a single partial row instead of landing
whole in one reduce task, as ``row_number()`` over a window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: list[str] | str, order_col: str, columns: list[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``.

    ``columns`` are the columns carried from that row (default: all others).
    ``order_col`` should be unique within a key, as a load sequence is.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = columns if columns is not None else [c for c in df.columns if c not in keys]
    if order_col not in carried:
        carried = [*carried, order_col]
    first = F.min_by(F.struct(*[F.col(c) for c in carried]), F.col(order_col)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}") for c in carried])


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of an unambiguous serialisation of a row's values (32 bytes).

    Each value is written with a presence marker and its length, so NULL,
    ``''`` and any text are told apart and no two different rows share a
    serialisation; equal digests then mean equal rows (a SHA-256 collision
    is not a practical concern).  Grouping on the digest shuffles 32 bytes
    per row instead of every text column.
    """
    parts = []
    for c in columns:
        v = F.col(c).cast("string")
        parts.append(
            F.when(v.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v)
            )
        )
    return F.unhex(F.sha2(F.concat(*parts), 256))


def exact_duplicate_groups(df: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """Groups of rows equal in all ``columns`` (NULL equals NULL, exact text).

    Returns one row per group: ``copies`` (group size) and the smallest and
    largest ``id_col`` as ``first_id`` and ``last_id``.
    """
    return (
        df.select(row_fingerprint(columns).alias("_fp"), F.col(id_col))
        .groupBy("_fp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(id_col).alias("first_id"),
            F.max(id_col).alias("last_id"),
        )
        .drop("_fp")
    )


def earliest_per_group(
    df: DataFrame, columns: list[str], order: list[str], carried: list[str]
) -> DataFrame:
    """One row per group of rows equal in ``columns``: the first in ``order``.

    Adds ``group_size``.  ``order`` is a list of columns compared in turn.
    """
    first = F.min(F.struct(*[F.col(c) for c in dict.fromkeys([*order, *carried])]))
    return (
        df.select(row_fingerprint(columns).alias("_fp"), *dict.fromkeys([*order, *carried]))
        .groupBy("_fp")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size"))
        .select(*[F.col(f"_first.{c}") for c in carried], "group_size")
    )
