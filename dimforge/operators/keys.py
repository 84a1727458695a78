"""Surrogate keys and key lookups.

``with_dense_key`` numbers rows 1..n in a global order without funnelling
the table through one partition: rows are split into order-preserving
buckets, each bucket is numbered by a window partitioned on the bucket, and a
running total of bucket sizes (a table with one row per bucket, so its size
is bounded by the bucket count) is broadcast as offsets.

``lookup_key`` resolves a surrogate key by natural key with a left join.  Spark
knows the size of the written dimension and broadcasts it or shuffles both
sides; adaptive execution then splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from dimforge.functions.columns import byte_prefix_bucket, hex_prefix_bucket
from dimforge.sources.storage import materialize

# Hex digits used to bucket MD5 keys: 16**3 = 4096 buckets, uniform by
# construction, so no bucket is hot even when one entity dominates the sales.
KEY_BUCKET_DIGITS = 3


def with_dense_key(
    df: DataFrame,
    key_name: str,
    order_by: list[str | Column],
    bucket: Column,
    start: int = 1,
    key_type: str = "int",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_name`` = 1-based rank of the rows in ``order_by`` order.

    ``bucket`` must be monotone in the order (every row of a smaller bucket
    sorts before every row of a larger one).  Ranks are dense when the order
    columns are unique, which is the case for deduplicated dimensions.
    ``counted`` has as many rows in every bucket as ``df``, but costs little to read.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    b = df.withColumn("_bucket", bucket)
    if counted is None:
        # The rows feed two branches (bucket sizes and numbering).  Writing them
        # once to the shared scratch area keeps the upstream scan, hashing and
        # shuffles from running twice; the optimizer prunes the size branch to a
        # different plan, so shuffle reuse cannot do this.
        b = counted = materialize(df.sparkSession, b, "dense_key").df
    else:
        counted = counted.withColumn("_bucket", bucket)
    sizes = counted.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = sizes.select(
        "_bucket", (F.sum("_size").over(running) - F.col("_size")).alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(*[c.asc_nulls_last() for c in order_cols])
    numbered = b.withColumn("_rn", F.row_number().over(within))
    # One row per bucket, so the broadcast side is bounded by the bucket count.
    keyed = numbered.join(F.broadcast(offsets), "_bucket", "left").withColumn(
        key_name, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast(key_type)
    )
    return keyed.drop("_bucket", "_rn", "_offset")


def dense_key_by_digest(df: DataFrame, key_name: str, digest_col: str, start: int = 1) -> DataFrame:
    """Rank rows by an MD5 column, as hex text or bytes, bucketed on its leading hex digits."""
    binary = isinstance(df.schema[digest_col].dataType, BinaryType)
    digits = F.hex(digest_col) if binary else F.col(digest_col)
    return with_dense_key(df, key_name, [digest_col], hex_prefix_bucket(digits, KEY_BUCKET_DIGITS), start)


def dense_key_by_text(
    df: DataFrame, key_name: str, order_by: list[str], start: int = 1
) -> DataFrame:
    """Rank rows by text columns in binary order, bucketed on leading bytes."""
    return with_dense_key(df, key_name, order_by, byte_prefix_bucket(order_by[0]), start)


def dense_key_by_number(
    df: DataFrame,
    key_name: str,
    order_col: str,
    start: int = 1,
    numbers: DataFrame | None = None,
    rows_per_bucket: int = 50_000,
    max_buckets: int = 1 << 12,
    key_type: str = "bigint",
) -> DataFrame:
    """Rank rows by a unique integer column without nulls, e.g. a load sequence number.

    One small aggregate (min, max, count) decides the plan.  When the values
    are contiguous the rank is ``value - min + start`` and needs no shuffle;
    otherwise ranges between approximate quantiles serve as buckets.  Each holds about
    ``rows_per_bucket`` rows, however large the gaps in the sequence are.
    ``numbers`` holds the same numbers as ``df`` where reading them there costs
    joins: the rows are then counted in it, and ``df`` is computed once.
    """
    source = df if numbers is None else numbers.select(order_col)
    stats = source.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")
    ).first()
    if stats is None or stats["n"] == 0:
        return df.withColumn(key_name, F.lit(None).cast(key_type))
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    if hi - lo + 1 == n:
        return df.withColumn(key_name, (F.col(order_col) - F.lit(lo) + F.lit(start)).cast(key_type))
    ranges = max(2, min(max_buckets, -(-n // rows_per_bucket)))
    cuts = source.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    ranged = with_ranges(df, "_range", order_col, cuts)
    counted = None if numbers is None else with_ranges(source, "_range", order_col, cuts)
    keyed = with_dense_key(ranged, key_name, [order_col], F.col("_range"), start, key_type, counted)
    return keyed.drop("_range")


def with_ranges(df: DataFrame, name: str, number: str, cuts: list[float]) -> DataFrame:
    """Add ``name``: the range between two ``cuts`` that ``number`` lies in, rising with it, NULL for NULL."""
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol=number, outputCol=name, handleInvalid="keep").transform(df)
    return ranged.withColumn(name, F.when(F.col(number).isNotNull(), F.col(name)))


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: list[str] | str,
    key_col: str,
    as_name: str | None = None,
    left_on: list[str] | None = None,
) -> DataFrame:
    """Left-join ``dim[key_col]`` onto ``df`` by equality of ``on``.

    NULL never matches NULL, so a row with a NULL natural key gets a NULL
    surrogate key.  ``left_on`` names the columns of ``df`` when they differ
    from the dimension's.
    """
    on_cols = [on] if isinstance(on, str) else list(on)
    left_cols = left_on or on_cols
    renamed = [f"_lk_{i}" for i in range(len(on_cols))]
    side = dim.select(
        *[F.col(c).alias(r) for c, r in zip(on_cols, renamed)],
        F.col(key_col).alias(as_name or key_col),
    )
    cond = [df[lc] == side[r] for lc, r in zip(left_cols, renamed)]
    return df.join(side, cond, "left").drop(*renamed)
