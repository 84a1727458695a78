"""Similarity join of texts on the Jaccard similarity of their word n-grams.

MinHash bands find the candidates and the full n-gram sets decide.  Texts with
the same words are one class throughout, so copies cost one row.  Buckets are
compared in blocks of bounded size, and what leaves a block is one row per
linked text: its links there and the least text it hangs together with.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.shingles import BASE, mix, ngrams, powers, words
from dimforge.operators.components import connected_components
from dimforge.sources.storage import materialize

#: Texts of a bucket, and n-grams in them, that are compared with each other at once.
BLOCK_TEXTS, BLOCK_NGRAMS = 512, 1_500_000
#: Columns of the text-by-n-gram matrix that are multiplied at once.
COLUMNS = 2048


def band_shape(threshold: float, recall: float) -> tuple[int, int]:
    """The cheapest (bands, rows) that find a pair at ``threshold`` with probability ``recall``.

    Among those, a pair at half the threshold must stay unlikely to meet.
    """
    found = []
    for rows, bands in itertools.product(range(1, 17), range(1, 257)):
        meet = lambda s: 1 - (1 - s**rows) ** bands
        if meet(threshold) >= recall and meet(threshold / 2) <= 0.6:
            found.append((rows * bands, bands, rows))
    return min(found)[1:]


def shingle_sets(word_hashes: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """n-gram hashes of several texts in a row, and where each text's begin.

    A text of fewer than ``n`` words has one n-gram, of all its words; a text
    without words has none.
    """
    count = np.diff(starts)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(size)])
    text = np.repeat(np.arange(len(count)), size)
    grams = np.concatenate([ngrams(word_hashes, n), np.zeros(n, np.uint64)])
    out = grams[starts[text] + np.arange(at[-1]) - at[text]]
    for k in np.flatnonzero((count > 0) & (count < n)):
        own = word_hashes[starts[k] : starts[k + 1]]
        out[at[k]] = ngrams(own, len(own))[0]
    return out, at


def _signatures(n: int, bands: int, rows: int):
    """A task's function from (doc_id, text) to the key of its words, its size and its band hashes."""
    rng = np.random.default_rng(7)
    flips, factors = rng.integers(0, 1 << 63, (2, bands * rows), np.uint64)
    factors |= np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            doc_ids = given.column(0).to_pylist()
            for first, word_hashes, starts in words(given.column(1).to_pylist()):
                grams, at = shingle_sets(word_hashes, starts, n)
                some = np.flatnonzero(np.diff(at))
                if not len(some):
                    continue
                cut = at[some]
                place = np.arange(len(word_hashes)) - np.repeat(starts[:-1], np.diff(starts))
                order = np.add.reduceat(word_hashes * powers(BASE, len(word_hashes))[place], starts[some])
                least = np.stack([np.minimum.reduceat((grams ^ a) * b, cut) for a, b in zip(flips, factors)], 1)
                band = np.full((len(some), bands), 0, np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    band = mix(band * BASE + least[:, k::rows])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([doc_ids[first + k] for k in some], pa.int64()),
                        "key1": mix(order).view(np.int64),
                        "key2": np.add.reduceat(mix(grams), cut).view(np.int64),
                        "size": np.diff(at)[some],
                        "bands": pa.ListArray.from_arrays(
                            np.arange(len(some) + 1, dtype=np.int32) * bands, band.view(np.int64).reshape(-1)
                        ),
                    }
                )

    return sign


def similarities(texts: list[str], n: int) -> np.ndarray:
    """Jaccard similarity of the n-gram sets of all pairs in a small list of texts."""
    sets = []
    for _, word_hashes, starts in words(texts):
        grams, at = shingle_sets(word_hashes, starts, n)
        sets += [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        both += holds @ holds.T
    union = size[:, None] + size[None, :] - both
    return both / np.maximum(union, 1)


def _compare(n: int, threshold: float):
    """A block's function from its texts to the linked ones."""

    def compare(block: pa.Table) -> pa.Table:
        node = block["node"].to_numpy()
        bands = np.array(block["bands"].to_pylist())
        own = block["band"][0].as_py()
        here = bands[:, own, None] == bands[None, :, own]
        for band in range(own):  # a pair is left to the first band in which it meets
            here &= bands[:, band, None] != bands[None, :, band]
        side = block["side"].to_numpy()
        if block["left"][0].as_py() != block["right"][0].as_py():
            here &= side[:, None] != side[None, :]
        np.fill_diagonal(here, False)
        if here.any():
            here &= similarities(block["text"].to_pylist(), n) >= threshold - 1e-9
        linked = np.flatnonzero(here.any(1))
        least = node.copy()
        while True:
            lower = np.minimum(least, np.where(here, least[None, :], np.iinfo(np.int64).max).min(1))
            if (lower == least).all():
                break
            least = lower
        links = here @ block["copies"].to_numpy()
        return pa.table({"node": node[linked], "least": least[linked], "links": links[linked].astype(np.int64)})

    return compare


def near_duplicates(
    spark: SparkSession, docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9995
) -> DataFrame:
    """The class and links of every row of ``docs`` (doc_id, text): doc_id, class_id, copies, links.

    Two documents are linked if the Jaccard similarity of their sets of word
    ``n``-grams is at least ``threshold``; ``recall`` is the least share of pairs
    at the very threshold that the bands find.  ``class_id`` is the least doc_id
    that a chain of links leads to, ``copies`` the number of documents with the
    same words, and ``links`` the number of other documents linked, copies
    included.  A text without words (null, empty, only signs) is alone: its own
    class, one copy, no link.  A null doc_id takes no part and has a null class;
    a doc_id that stands on several rows counts as one document.
    """
    bands, rows = band_shape(threshold, recall)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = materialize(
        spark,
        docs.where("doc_id is not null").mapInArrow(
            _signatures(n, bands, rows), "doc_id bigint, key1 bigint, key2 bigint, size bigint, bands array<bigint>"
        ),
        "signatures",
    ).df
    texts = signed.groupBy("key1", "key2").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")
    )
    texts = materialize(spark, texts, "texts").df
    spread = texts.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    buckets = (
        spread.groupBy("bucket", "band")
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.sum("size").alias("grams"),
            F.expr("bit_xor(xxhash64(node))").alias("who"),
            F.expr("bit_xor(xxhash64(node, 1))").alias("who_too"),
        )
        .where("texts > 1")
        # Buckets of the same texts say the same; the first band's is kept.
        .groupBy("who", "who_too", "texts", "grams")
        .agg(F.min(F.struct("band", "bucket")).alias("kept"))
        .select(
            "kept.bucket", "kept.band", F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("grams") / BLOCK_NGRAMS)).alias("parts")
        )
    )
    side = F.pmod(F.xxhash64("node"), "parts")
    members = (
        spread.select("node", "bucket", "band")
        .join(buckets, ["bucket", "band"])
        .select("node", "bucket", "band", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("node", "bucket", "band", "side", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"))
    )
    wanted = texts.select("node", "copies", "bands").join(members, "node")
    written = docs.withColumnRenamed("doc_id", "node").join(members.select("node").distinct(), "node", "left_semi")
    written = written.groupBy("node").agg(F.min("text").alias("text"))
    linked = (
        wanted.join(written, "node")
        .groupBy("bucket", "left", "right")
        .applyInArrow(_compare(n, threshold), "node bigint, least bigint, links bigint")
    )
    linked = materialize(spark, linked, "linked").df
    classes = connected_components(spark, linked.select(F.col("node").alias("src"), F.col("least").alias("dst")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        texts.select("key1", "key2", "node", "copies")
        .join(links, "node", "left")
        .join(classes, "node", "left")
        .select("key1", "key2", "copies", F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    by_doc = signed.select("doc_id", "key1", "key2").join(found, ["key1", "key2"]).drop("key1", "key2")
    alone = docs.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti")
    return by_doc.unionByName(
        alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("bigint").alias("copies"), F.lit(0).cast("bigint").alias("links"))
    )


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without all but the least doc_id of each class of :func:`near_duplicates`."""
    found = near_duplicates(spark, docs)
    dropped = found.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
