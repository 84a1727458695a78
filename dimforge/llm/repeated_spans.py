"""Removal of long byte strings that stand in more than one place.

The method is prefix doubling.  A position's rank names the string that starts
there; ranks of twice the length come from the pairs of ranks at a position and
one length further on, which Spark sorts and ranks anew.  Positions whose pair is
unique are dropped after every round, and the last round covers LENGTH bytes.

Most positions never enter the first round.  The SEED-byte string with the least
hash in a window of LENGTH bytes, its anchor, is the same in every copy of the
window, so windows whose anchor is unique are unique.  Neighbouring windows with
one anchor form a run.  Runs that are equal throughout need no ranks, nor do equal
blocks of the others, so ranks are for positions near the ends of a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.shingles import mix, prefix_hashes, span_hashes
from dimforge.sources.storage import materialize

LENGTH, SEED = 400, 128
#: Length of the strings that the first ranks name; each round doubles it up to LENGTH.
FIRST = 100
#: Neighbouring windows that are compared as a block before any is ranked.
BLOCK = 8
RANGE_SCHEMA = "doc_id bigint, mark int, low int, high int, anchor int, weight int, inner bigint, outer bigint"


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    step, least = 1, values
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = width - step
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _ranges(ids: tuple, low, high, anchor, weight, inner, outer) -> pa.RecordBatch:
    n = len(low)
    columns = [pa.array([ids[0]] * n, pa.int64()), pa.array([ids[1]] * n, pa.int32())]
    columns += [pa.array(np.asarray(c).astype(np.int32)) for c in (low, high, anchor, weight)]
    columns += [pa.array(c.view(np.int64)) for c in (inner, outer)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "low", "high", "anchor", "weight", "inner", "outer"])


def anchored(prefix: np.ndarray) -> tuple[np.ndarray, ...]:
    """All windows of a text in runs with one anchor: first and last start, anchor, and hashes of the seed and of the run."""
    at = np.arange(len(prefix) - SEED)
    seed = span_hashes(prefix, at, at + SEED)
    # Half of the hash, then the position: the first of equal seeds is the anchor.
    ranked = (seed & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (least_in_windows(ranked, LENGTH - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.flatnonzero(np.diff(anchor, prepend=-1))
    high = np.concatenate([low[1:], [len(anchor)]]) - 1
    anchor = anchor[low]
    return low, high, anchor, seed[anchor], _placed(span_hashes(prefix, low, high + LENGTH), anchor - low)


def _placed(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hashes of strings together with where the anchor stands in them."""
    return mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _first_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for given in batches:
        for doc_id, mark, text in zip(given.column(0).to_pylist(), given.column(1).to_pylist(), given.column(2)):
            data = np.frombuffer(text.as_py(), np.uint8)
            if len(data) >= LENGTH:
                low, high, anchor, inner, outer = anchored(prefix_hashes(data))
                yield _ranges((doc_id, mark), low, high, anchor, np.ones(len(low)), inner, outer)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open ranges, split at every BLOCK-th distance from the anchor."""
    for given in batches:
        for row in zip(*given.columns):
            doc_id, mark, text, open_ = (v.as_py() for v in row)
            prefix = prefix_hashes(np.frombuffer(text, np.uint8))
            low, high, anchor, weight = np.array([tuple(r.values()) for r in open_], np.int64).T
            first = (anchor - high) // BLOCK
            n = (anchor - low) // BLOCK - first + 1
            of = np.repeat(np.arange(len(n)), n)
            near = (first[of] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * BLOCK
            anchor = anchor[of]
            low, high = np.maximum(low[of], anchor - near - BLOCK + 1), np.minimum(high[of], anchor - near)
            inner = _placed(span_hashes(prefix, anchor - near, anchor - near - BLOCK + 1 + LENGTH), near)
            outer = _placed(span_hashes(prefix, low, high + LENGTH), anchor - low)
            yield _ranges((doc_id, mark), low, high, anchor, weight[of], inner, outer)


POSITION_SCHEMA = "doc_id bigint, mark int, at int, copied int, rank bigint, next bigint"


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions that open windows need, each with the first ranks there and FIRST bytes further on.

    These are the starts of the windows and the places at every second length
    after them.  ``copied`` bytes from there on have a copy in an equal run that
    isn't ranked itself.
    """
    for given in batches:
        for row in zip(*given.columns):
            doc_id, mark, text, open_ = (v.as_py() for v in row)
            prefix = prefix_hashes(np.frombuffer(text, np.uint8))
            copied = np.full(len(text), -1, np.int32)
            for run in open_:
                end = run["high"] + LENGTH
                for low in range(run["low"], run["low"] + LENGTH, 2 * FIRST):
                    high = low + run["high"] - run["low"] + 1
                    reach = end - np.arange(low, high) if run["weight"] > 1 else 0
                    copied[low:high] = np.maximum(copied[low:high], reach)
            at = np.flatnonzero(copied >= 0)
            ranks = [span_hashes(prefix, at + k, at + k + FIRST).view(np.int64) for k in (0, FIRST)]
            columns = [pa.array([doc_id] * len(at), pa.int64()), pa.array([mark] * len(at), pa.int32())]
            columns += [pa.array(at.astype(np.int32)), pa.array(copied[at]), *map(pa.array, ranks)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "at", "copied", "rank", "next"])


def _reranked(pairs: DataFrame, length: int) -> DataFrame:
    """Positions whose pair of ranks, now for ``length`` bytes, is not unique, with one rank for the pair."""
    pair = ["rank", "next"]
    times = F.when(F.col("copied") >= length, 2).otherwise(1)
    shared = pairs.groupBy(*pair).agg(F.sum(times).alias("n")).where("n > 1").drop("n")
    return pairs.join(shared, pair).select("doc_id", "mark", "at", "copied", F.xxhash64(*pair).alias("rank"))


def doubled(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Positions (doc_id, mark, at) whose LENGTH bytes stand elsewhere too."""
    length = 2 * FIRST
    ranked = _reranked(pairs, length)
    while length < LENGTH:
        ahead = Window.partitionBy("doc_id", "mark").orderBy("at").rangeBetween(length, length)
        pairs = ranked.withColumn("next", F.max("rank").over(ahead)).where("next is not null")
        length *= 2
        ranked = _reranked(materialize(spark, pairs, "ranks").df, length)
    return ranked.select("doc_id", "mark", "at")


def _settle(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges whose every window repeats, and those to look at more closely.

    ``inner`` is common to a range's windows, so they are unique if it is;
    ``outer`` holds them all, so they repeat if it does.  Of ranges with equal
    ``outer`` one goes on, counting twice, if others with its ``inner`` are open.
    """
    groups = ranges.groupBy("inner", "outer").agg(
        F.sum("weight").alias("n"), F.min(F.struct("doc_id", "mark", "low", "high", "anchor")).alias("one")
    )
    repeated = ranges.join(groups.where("n > 1").select("inner", "outer"), ["inner", "outer"], "left_semi")
    unclear = groups.groupBy("inner").agg(F.sum("n").alias("total"), F.min("n").alias("least")).where("total > 1 and least = 1")
    open_ = groups.join(unclear, "inner").select("one.*", F.least("n", F.lit(2)).cast("int").alias("weight"))
    return repeated.select("doc_id", "mark", "low", "high"), open_


def _identified(docs: DataFrame) -> DataFrame:
    """doc_id, mark and text in bytes; ``mark`` tells rows apart that share a doc_id or have none."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), F.hash(doc_id.isNull(), text).alias("mark"), text.alias("text"), doc_id.alias("given_id"))


def _with_texts(texts: DataFrame, open_: DataFrame) -> DataFrame:
    """Texts with their open ranges: doc_id, mark, text and open."""
    by_text = open_.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("low", "high", "anchor", "weight")).alias("open"))
    return texts.join(by_text, ["doc_id", "mark"]).select("doc_id", "mark", "text", "open")


def repeated_windows(spark: SparkSession, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Starts of windows that stand elsewhere too (doc_id, mark, low, high), and the texts that may hold any."""
    first = materialize(spark, texts.mapInArrow(_first_ranges, RANGE_SCHEMA), "anchors").df
    often = first.groupBy("inner").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("inner")
    ranges = materialize(spark, first.join(often, "inner"), "anchors").df
    key = ["doc_id", "mark"]
    suspects = materialize(spark, texts.join(ranges.select(*key).distinct(), key, "left_semi").distinct(), "suspects").df
    runs, open_ = _settle(ranges)
    blocks = _with_texts(suspects, open_).mapInArrow(_blocks, RANGE_SCHEMA)
    blocks, open_ = _settle(materialize(spark, blocks, "anchors").df)
    pairs = _with_texts(suspects, open_).mapInArrow(_positions, POSITION_SCHEMA)
    found = doubled(spark, materialize(spark, pairs, "ranks").df)
    single = found.select(*key, F.col("at").alias("low"), F.col("at").alias("high"))
    return runs.unionByName(blocks).unionByName(single), suspects


CUT_SCHEMA = "doc_id bigint, mark int, spans array<struct<start:int,end:int>>, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping windows to spans and take them out."""
    for given in batches:
        for row in zip(*given.columns):
            doc_id, mark, text, windows = (v.as_py() for v in row)
            edge = np.zeros(len(text) + 1, np.int32)
            low, high = np.array([tuple(w.values()) for w in windows], np.int64).T
            np.add.at(edge, low, 1)
            np.add.at(edge, high + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            ends = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            spans = [{"start": a, "end": b} for a, b in zip(ends[::2], ends[1::2])]
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_id], pa.int64()),
                    pa.array([mark], pa.int32()),
                    pa.array([spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([kept], pa.binary()),
                ],
                ["doc_id", "mark", "spans", "kept"],
            )


def cut_repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) that lose bytes: doc_id, mark, spans removed and the bytes kept.

    A byte goes if a string of LENGTH bytes over it also starts anywhere else,
    in the same text or another.  Strings are those of the given texts, matches
    never cross documents, and shorter texts lose nothing.  Equal rows give one
    row here; ``mark`` is that of :func:`_identified`.
    """
    windows, suspects = repeated_windows(spark, _identified(docs).drop("given_id"))
    key = ["doc_id", "mark"]
    by_text = windows.groupBy(*key).agg(F.collect_list(F.struct("low", "high")).alias("windows"))
    return suspects.join(by_text, key).select(*key, "text", "windows").mapInArrow(_cut, CUT_SCHEMA)


def repeated_span_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes kept.

    A null text counts as empty, a null doc_id stays null, and rows that repeat
    are copies of each other like any others.
    """
    cut = cut_repeated_spans(spark, docs).select(
        "doc_id", "mark", F.size("spans").cast("bigint").alias("n_spans"), F.octet_length("kept").alias("left"), F.sha2("kept", 256).alias("cut_sha256")
    )
    whole = _identified(docs).select(
        "doc_id", "mark", "given_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha256")
    )
    return whole.join(cut, ["doc_id", "mark"], "left").select(
        F.col("given_id").alias("doc_id"),
        "n_bytes",
        F.coalesce(F.col("n_bytes") - F.col("left"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )
