"""Stretches of text that repeat the same few words again and again.

A run is a stretch of words in which each word equals the one ``period`` before
it.  Runs are found by internal pattern matching: the words of some documents
are sorted into a suffix array by doubling, so that every block of 2^k words has
a range of it.  A wavelet tree over that array answers where a block stands next.
Occurrences less than a block apart lie in an arithmetic progression, whose step
is a candidate period.  Blocks start every half length, so some block lies in
each run of three periods or more and finds it.  The same ranges tell how far
the period holds to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.shingles import chunks

#: Bytes between words: the space and the control characters 9 to 13.
BETWEEN = np.zeros(256, bool)
BETWEEN[[32, *range(9, 14)]] = True

RUN = "struct<start: bigint, length: bigint, period: bigint>"
RUNS = f"doc_id bigint, runs array<{RUN}>, strongest {RUN}, text string"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def block_names(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of several texts, and for each k a name for the 2^k words from each position.

    Names are equal just if the blocks are and stand in the same text.  A name is
    where the block's range starts in the suffix array.  ``ends`` holds where the
    text of each word ends.  The last entry of each list of names is a name of its own.
    """
    n = len(words)
    key = ends * (int(words.max()) + 1) + words
    names, size = [], 1
    order = np.argsort(key, kind="stable")
    name = np.full(n + 1, -1)
    key, slots = key[order], np.arange(n)
    while True:
        new = np.diff(key, prepend=key[0] - 1) != 0
        first = np.maximum.accumulate(np.where(new, slots, 0))
        name[order[slots]] = first
        names.append(name.astype(np.int32))
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order, names
        open_ = order[slots]
        after = open_ + size
        after = np.where(after < ends[open_], name[np.minimum(after, n)], -1)
        key = name[open_] * (n + 1) + after + 1
        by = np.argsort(key, kind="stable")
        order[slots], key = open_[by], key[by]
        size *= 2


class WaveletTree:
    """A permutation of the numbers below ``len(values)``, searched by range of positions and value."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, (len(values) - 1).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            low = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(low)]))
            values = np.concatenate([values[low], values[~low]])

    def _step(self, zeros: np.ndarray, begin: np.ndarray, end: np.ndarray, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = zeros[begin], zeros[end]
        return np.where(up, zeros[-1] + begin - a, a), np.where(up, zeros[-1] + end - b, b)

    def successor(self, begin: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least number above ``value`` at the positions from ``begin`` to ``end``; -1 if there is none."""
        a, b, smaller = begin, end, np.zeros(len(begin), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            up = (value >> bit & 1) == 1
            smaller += np.where(up, zeros[b] - zeros[a], 0)
            a, b = self._step(zeros, a, b, up)
        rank = smaller + (b - a)  # what is left equals the value itself
        some = rank < end - begin
        a, b, found = begin, end, np.zeros(len(begin), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            low = zeros[b] - zeros[a]
            up = rank >= low
            rank, found = np.where(up, rank - low, rank), found | up.astype(np.int64) << bit
            a, b = self._step(zeros, a, b, up)
        return np.where(some, found, -1)


def _common(names: list[np.ndarray], i: np.ndarray, j: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from ``i`` and ``j`` > ``i`` on, or before them."""
    length = np.zeros(len(i), np.int64)
    for k in range(len(names) - 1, -1, -1):
        step = 1 << k
        a = i - length - step if back else i + length
        b = j - length - step if back else j + length
        same = (a >= 0) & (b < len(names[k])) & (names[k][np.maximum(a, 0)] == names[k][np.minimum(b, len(names[k]) - 1)])
        length += same * step
    return length


def find_runs(words: np.ndarray, ends: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """All runs (start, length, period) of some texts' words, by start and period, with ``least`` words and ``repeats`` periods at least."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    order, names = block_names(words, ends)
    # How far the same word is away; no block stands nearer to its next occurrence.
    near = np.full(len(words), len(words))
    by = np.argsort(names[0][:-1], kind="stable")
    same = np.diff(names[0][by]) == 0
    near[by[:-1][same]] = np.diff(by)[same]
    asked = []
    for k, name in enumerate(names):
        step = max(1, 1 << k >> 1)
        at = np.arange(0, len(words), step)
        at = at[near[at] <= 1 << k]
        if len(at):
            size = np.bincount(name[:-1], minlength=len(words))
            begin = name[at].astype(np.int64)
            some = size[begin] > 1
            asked.append(np.stack([at[some], begin[some], (begin + size[begin])[some], np.full(some.sum(), 1 << k)]))
    at, begin, end, block = np.concatenate(asked, axis=1) if asked else np.zeros((4, 0), np.int64)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    period = WaveletTree(order).successor(begin, end, at) - at
    found = (period > block // 2) & (period <= block)
    at, period = at[found], period[found]
    before = _common(names, at, at + period, back=True)
    length = before + period + _common(names, at, at + period, back=False)
    runs = np.stack([at - before, period, length], 1)
    return np.unique(runs[length >= np.maximum(least, repeats * period)], axis=0)[:, [0, 2, 1]]


def _split(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some texts with a space after each, where words start and end, and each text's first word."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edge = np.flatnonzero(np.diff(~BETWEEN[data], prepend=False))
    text_at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return data, edge[::2], edge[1::2], np.searchsorted(edge[::2], text_at)


def _numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, equal just for equal ones."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    inside = ~BETWEEN[data]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _without(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, stays: np.ndarray) -> list[str]:
    """The texts of the words that stay, with one space between them."""
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[stays]] += 1
    edge[ends[stays] + 1] -= 1
    kept = np.where(BETWEEN[data], np.uint8(32), data)[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes()
    size = np.concatenate([[0], np.cumsum(np.where(stays, ends - starts + 1, 0))])[first]
    return [kept[a : max(a, b - 1)].decode() for a, b in zip(size[:-1].tolist(), size[1:].tolist())]


def collapse_periodic_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Find the runs of every row of ``docs`` (doc_id, text) and take out all but their first period.

    Words are what stands between spaces and the control characters 9 to 13, and
    ``start`` counts them from 0.  A run has its smallest period, at least
    ``least`` words and ``repeats`` periods, and is as long as its text allows.
    Returns doc_id, runs by start and period, strongest (the one with the most
    periods, then the first, then the shortest period; null without runs) and the
    text that is left, with one space between words.  A null text counts as
    empty, repeated rows are searched as often as they occur, and other columns
    are ignored.  Needs no shuffle; texts are searched whole, some together.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            texts = [(t or "").encode() for t in given.column(1).to_pylist()]
            for a, b in chunks([len(t) for t in texts]):
                data, starts, ends, first = _split(texts[a:b])
                text_end = np.repeat(first[1:], np.diff(first))
                runs = find_runs(_numbers(data, starts, ends), text_end, least, repeats)
                start, length, period = runs.T
                gone = np.zeros(len(starts) + 1, np.int64)
                np.add.at(gone, start + period, 1)
                np.add.at(gone, start + length, -1)
                cut = np.searchsorted(start, first)
                strongest: list[dict | None] = [None] * (b - a)
                own = np.searchsorted(first, start, "right") - 1
                runs[:, 0] -= first[own]
                # Quotients of numbers below 2^26 differ as floats if they differ at all.
                order = np.lexsort((period, start, -length / np.maximum(period, 1), own))
                for k in order[np.diff(own[order], prepend=-1) != 0]:
                    strongest[own[k]] = dict(zip(("start", "length", "period"), runs[k].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        given.column(0).slice(a, b - a),
                        pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.StructArray.from_arrays([*map(pa.array, runs.T)], fields=list(RUN_TYPE))),
                        pa.array(strongest, RUN_TYPE),
                        pa.array(_without(data, starts, ends, first, np.cumsum(gone[:-1]) == 0), pa.string()),
                    ],
                    ["doc_id", "runs", "strongest", "text"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, RUNS)
