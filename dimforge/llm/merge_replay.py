"""Byte-level byte-pair encoding of whole texts, and decoding.

A vocabulary is a list of byte strings by rank.  A text is cut into words by a
split pattern, and within a word the neighbours that make the string of the
lowest rank are merged, again and again.  Here the new words of many texts are
encoded together: an index tells for each string where two neighbours would make
it, the merges are replayed in order of rank over all words at once, and a merge
looks at nothing but the neighbours of what it joined.  Words that a process has
seen before keep their ids, so most texts bring few new ones.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies cut a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(SPLIT)
#: Stretches that no word of SPLIT crosses: those between white space, with the space before them.
STRETCHES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: These are white space for Python but not for SPLIT.
CONTROLS = re.compile("[\x1c-\x1f]")
#: Characters of text whose stretches are looked up together.
SLICE_CHARS = 1 << 20
#: Characters of new words whose merges are replayed together.
REPLAY_CHARS = 1 << 18
#: Characters of remembered stretches after which older ones start to be forgotten.
MEMORY_CHARS = 2_000_000
#: Bytes of ids or text handed back to Spark at once.
BATCH_BYTES = 8 << 20


class Merges:
    """A vocabulary, and the replay of its merges over many words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.text = [b""] * (max(ranks.values()) + 1)
        for string, rank in ranks.items():
            self.text[rank] = string
        self.length = list(map(len, self.text))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.double = np.full((256, 256), -1, np.int32)
        for string, rank in ranks.items():
            if len(string) == 2:
                self.double[string[0], string[1]] = rank

    def _neighbours(self, data: np.ndarray, inside: np.ndarray) -> dict[int, list[int]]:
        """For each string, where two neighbouring bytes make it, in ascending order."""
        made = np.where(inside[:-1] & inside[1:], self.double[data[:-1], data[1:]], -1)
        at = np.flatnonzero(made >= 0)
        order = np.argsort(made[at], kind="stable")
        rank, at = made[at][order], at[order]
        cuts = np.flatnonzero(np.diff(rank, prepend=-1))
        return {int(rank[a]): part.tolist() for a, part in zip(cuts, np.split(at, cuts[1:]))} if len(at) else {}

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        size = np.array([len(w) for w in words])
        data = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        inside = np.ones(len(data), bool)
        edge = np.concatenate([[0], np.cumsum(size + 1)])
        inside[edge] = False
        where = self._neighbours(data, inside)
        # token: the id at the byte where it starts, -1 elsewhere; begin: where the token that ends at a byte starts.
        token = np.where(inside, self.single[data], -1).tolist()
        begin = np.where(inside, np.arange(len(data)), -1).tolist()
        text, length, rank_of = self.text, self.length, self.ranks.get
        open_ = list(where)
        heapify(open_)

        def found(rank: int, at: int) -> None:
            if rank in where:
                where[rank].append(at)
            else:
                where[rank] = [at]
                heappush(open_, rank)

        while open_:
            rank = heappop(open_)
            places, string, size_made = where.pop(rank), text[rank], length[rank]
            if len(places) > 1:
                places.sort()
            for k, at in enumerate(places):
                if (left := token[at]) < 0:
                    continue
                middle, end = at + length[left], at + size_made
                if (right := token[middle]) < 0 or middle + length[right] != end:
                    continue  # merged with others meanwhile
                token[at], token[middle], begin[end - 1] = rank, -1, at
                lowest = rank
                if (start := begin[at - 1]) >= 0 and (new := rank_of(text[token[start]] + string)) is not None:
                    found(new, start)
                    lowest = min(lowest, new)
                if (after := token[end]) >= 0 and (new := rank_of(string + text[after])) is not None:
                    found(new, at)
                    lowest = min(lowest, new)
                if lowest < rank and k + 1 < len(places):  # that merge comes before the rest of these
                    where[rank] = places[k + 1 :]
                    heappush(open_, rank)
                    break
        token = np.array(token, np.int32)
        ids = token[token >= 0].astype("<u4").tobytes()
        cuts = (4 * np.concatenate([[0], np.cumsum(token >= 0)])[edge]).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


class TextEncoder:
    """Encodes whole texts with a vocabulary, remembering the ids of stretches seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chars = 0

    @cached_property
    def library(self):
        """The tiktoken library's encoder, for characters that only its own tables know."""
        from tiktoken import Encoding

        return Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.merges.ranks, special_tokens={})

    def _learn(self, stretches: list[str]) -> None:
        """Remember the ids of new stretches, replaying the merges of all their words together."""
        ranks, words = self.merges.ranks, {}
        for stretch in filter(has_new_characters, stretches):
            self.known[stretch] = np.array(self.library.encode_ordinary(stretch), "<u4").tobytes()
        parts = {s: WORDS.findall(s) for s in stretches if s not in self.known}
        for word in set().union(*parts.values()):
            rank = ranks.get(word.encode())
            words[word] = self.known.get(word) if rank is None else rank.to_bytes(4, "little")
        new, held = [], 0
        for word in [w for w, ids in words.items() if ids is None]:
            new.append(word)
            held += len(word)
            if held > REPLAY_CHARS:
                words.update(zip(new, self.merges.replay([w.encode() for w in new])))
                new, held = [], 0
        if new:
            words.update(zip(new, self.merges.replay([w.encode() for w in new])))
        self.known.update((s, b"".join(map(words.__getitem__, part))) for s, part in parts.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        stretches = [STRETCHES.findall(t) if not CONTROLS.search(t) else [t] for t in texts]
        new = set().union(*stretches).difference(self.known)
        for stretch in new & self.older.keys():
            self.known[stretch] = self.older[stretch]
        self._learn(list(new.difference(self.known)))
        ids = [b"".join(map(self.known.__getitem__, s)) for s in stretches]
        self.chars += sum(map(len, new))
        if self.chars > MEMORY_CHARS:
            self.known, self.older, self.chars = {}, self.known, 0
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.merges.text.__getitem__, ids.tolist()))


def has_new_characters(text: str) -> bool:
    """Whether Python's Unicode tables are too old to tell if all characters of ``text`` are letters."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in text)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: in each line a string in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(string): int(rank) for string, rank in map(bytes.split, filter(bytes.strip, lines))}


@lru_cache(maxsize=1)
def task_encoder(ranks_file: str) -> TextEncoder:
    """The encoder of this Python process, which later tasks find with all that it remembers."""
    return TextEncoder(read_ranks(ranks_file))


def cut_long(text: str) -> Iterator[str]:
    """``text`` in parts of about SLICE_CHARS that no word crosses."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        space = re.compile(r"(?<=[^\s\x1c-\x1f]) ").search(text, start + SLICE_CHARS)
        if not space:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The token ids of every row of ``docs`` (doc_id, text): doc_id and ids, an array of integers.

    Texts are encoded whole and without special tokens; a null or empty text has
    no ids.  Repeated rows are encoded as often as they occur, and other columns
    are ignored.  ``ranks_file`` must exist on every machine.  Needs no shuffle.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(ranks_file)
        doc_ids: list[int | None] = []
        parts: list[str] = []
        owner: list[int] = []
        chars = 0

        def batch() -> pa.RecordBatch:
            ids = encoder.encode(parts)
            size = np.bincount(np.array(owner, np.int64), [len(x) // 4 for x in ids], len(doc_ids)).astype(np.int64)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), values)
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists], ["doc_id", "ids"])

        for given in batches:
            for doc_id, text in zip(given.column(0).to_pylist(), given.column(1)):
                doc_ids.append(doc_id)
                for part in cut_long(text.as_py() or ""):
                    parts.append(part)
                    owner.append(len(doc_ids) - 1)
                    chars += len(part)
                if chars >= SLICE_CHARS:
                    yield batch()
                    doc_ids, parts, owner, chars = [], [], [], 0
        if doc_ids:
            yield batch()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for: doc_id, ids and decoded."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(ranks_file)
        for given in batches:
            decoded = [encoder.decode(ids.values.to_numpy()) for ids in given.column(1)]
            yield pa.RecordBatch.from_arrays([given.column(0), given.column(1), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")
