"""Nearest neighbours with a vantage-point tree for each shard of the vectors.

A tree splits its vectors by their distance to one of them.  The triangle
inequality tells which side cannot hold anything near enough; a relaxation
above one skips sides that could, for speed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.sources.storage import materialize

#: Vectors of a shard, of a leaf, and queries that search a tree together.
SHARD, LEAF, BLOCK = 8192, 64, 512


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances of all queries to all vectors, in double precision."""
    out = np.empty((len(queries), len(vectors)))
    for k, q in enumerate(queries):
        out[k] = np.sqrt(np.square(vectors - q).sum(1))
    return out


def build(ids: np.ndarray, vectors: np.ndarray):
    """A tree as nested tuples: a leaf (ids, vectors) or (vantage point, ((least, most distance), subtree) twice).

    The halves are equal in size whatever the distances, so copies of one vector don't deepen the tree.
    """
    if len(ids) <= LEAF:
        return ids, vectors
    point = vectors[distances(vectors[:1], vectors)[0].argmax()]
    away = distances(point[None], vectors)[0]
    order = np.argsort(away, kind="stable")
    halves = order[: len(ids) // 2], order[len(ids) // 2 :]
    return point, *(((away[h].min(), away[h].max()), build(ids[h], vectors[h])) for h in halves)


class Nearest:
    """The ``k`` nearest vectors found so far for each query, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float):
        self.query_ids, self.queries, self.k, self.relaxation = query_ids, queries, k, relaxation
        self.score = np.full((len(queries), k), np.inf)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)

    def search(self, tree, active: np.ndarray) -> None:
        if len(tree) == 2:
            ids, vectors = tree
            score = np.concatenate([self.score[active], distances(self.queries[active], vectors)], 1)
            id_ = np.concatenate([self.id[active], np.broadcast_to(ids, (len(active), len(ids)))], 1)
            score = np.where(id_ == self.query_ids[active, None], np.inf, score)
            best = np.lexsort((id_, score), axis=1)[:, : self.k]
            self.score[active], self.id[active] = np.take_along_axis(score, best, 1), np.take_along_axis(id_, best, 1)
            return
        point, near, far = tree
        away = distances(point[None], self.queries[active])[0]
        inside = away <= (near[0][1] + far[0][0]) / 2
        for queries_inside, order in ((inside, (near, far)), (~inside, (far, near))):
            mine, at = active[queries_inside], away[queries_inside]
            for (least, most), subtree in order:
                # No vector there is nearer than the gap; rounding may make it seem so by a hair.
                gap = np.maximum(least - at, at - most) * self.relaxation * (1 - 1e-12)
                left = gap <= self.score[mine, -1]
                if left.any():
                    self.search(subtree, mine[left])


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector in doubles and its length; without vectors that are null, zero or hold a null, NaN or infinity."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector")).where("vec_id is not null and vector is not null")
    return rows.where(~bad & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)


def _pack(name: str, make):
    """A function from the rows of a group to one row with what ``make`` builds of them."""

    def pack(rows: pa.Table) -> pa.Table:
        built = pickle.dumps(make(*_matrix(rows)), protocol=5)
        return pa.table({"size": rows["size"][:1], name: pa.array([built], pa.binary())})

    return pack


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, relaxation: float = 1.0
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id, embedding): query_id, rank, vec_id, score.

    A query's own vec_id is no candidate, ties go to the smaller vec_id, and
    there are fewer rows if there are fewer candidates.  Vectors that are null,
    zero or hold a null, NaN or infinite component take no part; vectors of
    different length are never compared.  A vec_id that stands on several rows
    counts once for each different vector.  ``relaxation`` 1 finds exactly the
    nearest; a larger one searches less.
    """
    usable, asked = _usable(vectors).distinct(), _usable(queries).distinct()
    rows = usable.count()
    shards, blocks = max(1, -(-rows // SHARD)), max(1, -(-asked.count() // BLOCK))
    trees = (
        usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
        .groupBy("size", "shard")
        .applyInArrow(_pack("tree", build), "size int, tree binary")
    )
    trees = materialize(spark, trees, "trees").df
    blocks = (
        asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .groupBy("size", "block")
        .applyInArrow(_pack("queries", lambda ids, vectors: (ids, vectors)), "size int, queries binary")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for tree, block in zip(given.column(0), given.column(1)):
                found = Nearest(*pickle.loads(block.as_py()), k, relaxation)
                found.search(pickle.loads(tree.as_py()), np.arange(len(found.queries)))
                real = np.isfinite(found.score)
                query = np.broadcast_to(found.query_ids[:, None], real.shape)
                yield pa.RecordBatch.from_pydict({"query_id": query[real], "vec_id": found.id[real], "score": found.score[real]})

    pairs = trees.join(blocks, "size").select("tree", "queries").repartition(max(1, shards))
    near = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
