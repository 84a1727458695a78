"""Key numbering, first-row selection and duplicate grouping against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.operators import keys
from dimforge.operators.dedup import exact_duplicate_groups, keep_first
from dimforge.operators.keys import dense_key_by_digest, dense_key_by_number, dense_key_by_text
from dimforge.operators.quality import orphan_count


def test_digest_key_equals_global_rank(spark):
    df = spark.range(3000).select(F.md5(F.col("id").cast("string")).alias("k"))
    got = {r.k: r.key for r in dense_key_by_digest(df, "key", "k").collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(got))}
    assert got == expected


def test_text_key_equals_binary_order_rank(spark):
    names = ["b", "a", "Z", "ä", "ab", "A", "Ärger", "zz", "é", "Б", "a b", "\tx"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.key for r in dense_key_by_text(df, "key", ["name"]).collect()}
    expected = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode()))}
    assert got == expected


def test_number_key_with_gaps_and_contiguous(spark):
    ids = random.Random(1).sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "sid long")
    got = {r.sid: r.k for r in dense_key_by_number(df, "k", "sid", rows_per_bucket=100).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(ids))}
    contiguous = spark.range(5, 105).withColumnRenamed("id", "sid")
    got = {r.sid: r.k for r in dense_key_by_number(contiguous, "k", "sid").collect()}
    assert got == {s: s - 4 for s in range(5, 105)}


def test_number_key_splits_rows_evenly_despite_a_huge_gap(spark, monkeypatch):
    ids = [*range(1, 4001), 10**15, 10**15 + 7]
    df = spark.createDataFrame([(i,) for i in ids], "sid long")
    largest = []

    def numbered(rows, key_name, order_by, bucket, *args):
        largest.append(rows.groupBy(bucket.alias("b")).count().agg(F.max("count")).first()[0])
        return with_dense_key(rows, key_name, order_by, bucket, *args)

    with_dense_key = keys.with_dense_key
    monkeypatch.setattr(keys, "with_dense_key", numbered)
    got = {r.sid: r.k for r in dense_key_by_number(df, "k", "sid", rows_per_bucket=100).collect()}
    assert got == {s: i + 1 for i, s in enumerate(ids)}
    assert largest[0] <= 200


def test_rows_are_numbered_without_a_copy_when_their_numbers_can_be_read_elsewhere(spark, monkeypatch):
    ids = [*range(1, 1001), *range(5000, 6000), 10**12]
    numbers = spark.createDataFrame([(i,) for i in ids], "sid long")
    df = numbers.join(numbers.select(F.col("sid").alias("other")), F.col("sid") == F.col("other") + 1, "left")

    def copied(*args):
        raise AssertionError("the joined rows were written to be counted")

    monkeypatch.setattr(keys, "materialize", copied)
    got = {r.sid: r.k for r in dense_key_by_number(df, "k", "sid", 3, numbers, rows_per_bucket=100).collect()}
    assert got == {s: i + 3 for i, s in enumerate(ids)}


def test_keep_first_matches_window_rank_with_a_hot_key(spark):
    rng = random.Random(2)
    # A third of the rows share one key.
    rows = [(("hot" if i % 3 == 0 else f"k{rng.randint(0, 50)}"), i, f"v{i}") for i in rng.sample(range(10_000), 3000)]
    df = spark.createDataFrame(rows, "k string, sid long, v string")
    got = {(r.k, r.sid, r.v) for r in keep_first(df, "k", "sid", ["v"]).collect()}
    w = Window.partitionBy("k").orderBy("sid")
    ref = df.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    assert got == {(r.k, r.sid, r.v) for r in ref.collect()}


def test_exact_duplicates_tell_null_from_empty(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", ""), (4, "a", ""), (5, "b", "x"), (6, "A", None)]
    df = spark.createDataFrame(rows, "sid long, c1 string, c2 string")
    groups = exact_duplicate_groups(df, ["c1", "c2"], "sid").where("copies > 1")
    got = sorted((r.first_id, r.copies, r.last_id) for r in groups.collect())
    assert got == [(1, 2, 2), (3, 2, 4)]


def test_orphans_are_counted_by_row(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "fk int")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    assert orphan_count(child, "fk", parent, "key").first().orphan_count == 2
