"""Benchmark passages in documents, found by greedy string tiling on words.

Runs of words that a document shares with a benchmark item are marked longest
first and never overlap, wherever they stand.  So a passage counts in full even
if its parts were reordered or other text was put between them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.shingles import ngrams, words

#: Bytes of benchmark text that are sent to the tasks at once; each such slice takes a pass over the documents.
SLICE_BYTES = 32 << 20
LEAK_SCHEMA = "doc_id bigint, item_id bigint, coverage double, tiles int, matched_words int, item_words int"


def tile(at: np.ndarray, item_at: np.ndarray, least: int, item_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from all places where ``least`` words agree: (length, item position, text position) of each tile."""
    order = np.lexsort((at, at - item_at))
    at, item_at = at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(at - item_at) != 0) | (np.diff(at) != 1)) + 1
    first = np.concatenate([[0], breaks])
    length = np.diff(np.concatenate([first, [len(at)]])) + least - 1
    start = int(at.min())
    text_free, item_free = np.ones(int(at.max()) + least - start, bool), np.ones(item_words, bool)
    matches = list(zip((-length).tolist(), item_at[first].tolist(), (at[first] - start).tolist()))
    heapq.heapify(matches)
    tiles = []
    while matches and item_free.any():
        size, j, i = heapq.heappop(matches)
        size = -size
        free = text_free[i : i + size] & item_free[j : j + size]
        if free.all():
            text_free[i : i + size] = item_free[j : j + size] = False
            tiles.append((size, j, i + start))
            continue
        edge = np.flatnonzero(np.diff(free, prepend=False, append=False))
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            if b - a >= least:
                heapq.heappush(matches, (a - b, j + a, i + a))
    return tiles


class Benchmark:
    """Word n-grams of benchmark items, sorted for lookup."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None], least: int):
        self.item_ids, self.least = item_ids, least
        self.words = np.zeros(len(texts), np.int64)
        grams, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, word_hashes, starts in words(texts):
            for k, (a, b) in enumerate(zip(starts[:-1], starts[1:]), first):
                own = ngrams(word_hashes[a:b], least)
                self.words[k] = b - a
                grams.append(own)
                owners.append(np.full(len(own), k))
                places.append(np.arange(len(own)))
        gram, owner, place = map(np.concatenate, (grams, owners, places))
        order = np.argsort(gram, kind="stable")
        self.gram, self.owner, self.place = gram[order], owner[order], place[order]
        self.filter_mask = np.uint64((1 << max(16, (8 * len(gram)).bit_length())) - 1)
        self.filter = np.zeros(int(self.filter_mask) + 1, bool)
        self.filter[self.gram & self.filter_mask] = True

    def leaks(self, word_hashes: np.ndarray, starts: np.ndarray, least_coverage: float) -> Iterator[tuple]:
        """(text, item_id, coverage, tiles, matched words, item words) for texts in a row."""
        grams = ngrams(word_hashes, self.least)
        at = np.flatnonzero(self.filter[grams & self.filter_mask])
        text = np.searchsorted(starts, at, "right") - 1
        inside = at + self.least <= starts[text + 1]
        at, text = at[inside], text[inside]
        low, high = (np.searchsorted(self.gram, grams[at], s) for s in ("left", "right"))
        n = high - low
        found = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, text = np.repeat(at, n), np.repeat(text, n)
        owner, place = self.owner[found], self.place[found]
        order = np.lexsort((owner, text))
        at, text, owner, place = at[order], text[order], owner[order], place[order]
        cut = np.flatnonzero((np.diff(text) != 0) | (np.diff(owner) != 0)) + 1
        for a, b in zip([0, *cut.tolist()], [*cut.tolist(), len(at)]):
            if a == b:
                continue
            item_words = int(self.words[owner[a]])
            tiles = tile(at[a:b], place[a:b], self.least, item_words)
            matched = sum(t[0] for t in tiles)
            if matched >= least_coverage * item_words:
                yield int(text[a]), self.item_ids[owner[a]], matched / item_words, len(tiles), matched, item_words


def find_leaks(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least: int = 5, least_coverage: float = 0.5
) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it covers to at least ``least_coverage``.

    Tiles have ``least`` words or more, so an item with fewer words is never
    found, nor are null and empty texts on either side.  Rows that repeat in
    the benchmark count once; documents that repeat are reported each time, and
    a null doc_id or item_id stays null.  The benchmark goes to the tasks in
    slices of bounded size, so one of any size works.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / SLICE_BYTES))
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()
        known = spark.sparkContext.broadcast(Benchmark([r.item_id for r in rows], [r.text for r in rows], least))

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for given in batches:
                doc_ids = given.column(0).to_pylist()
                found = [
                    (doc_ids[first + k], *rest)
                    for first, word_hashes, starts in words(given.column(1).to_pylist())
                    for k, *rest in known.value.leaks(word_hashes, starts, least_coverage)
                ]
                if found:
                    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int32()]
                    names = ["doc_id", "item_id", "coverage", "tiles", "matched_words", "item_words"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

        return docs.mapInArrow(leaks, LEAK_SCHEMA)

    return reduce(DataFrame.unionByName, map(search, range(slices)))


def drop_leaking(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`find_leaks` reports."""
    return docs.join(find_leaks(spark, docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
