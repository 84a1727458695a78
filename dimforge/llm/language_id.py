"""Language identification with one bit-sliced Bloom filter for all languages.

Every slot of the filter holds one bit per language.  Looking up an n-gram ands
the slots of its hashes, which gives all languages that use it at once; the
bits are counted per language over a text and corrected for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.shingles import chunks, mix

#: An n-gram belongs to a language if it makes up this share of its n-grams,
#: and this share of its rate in the language that uses it most.  The first
#: bounds the model to 1 / LEAST_RATE n-grams a language.
LEAST_RATE, LEAST_RATIO = 2e-5, 0.3
BYTES = 4
HASHES = 3
SLOTS_PER_GRAM = 16
#: ASCII signs, digits and white space all count as a space.
PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _grams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of texts: the first one's position, all n-grams of lower-cased bytes, and where each text's start."""
    encoded = [b"   " + t.lower().encode().translate(PLAIN) + b" " for t in texts]
    for a, b in chunks([len(t) for t in encoded]):
        data = np.frombuffer(b"".join(encoded[a:b]) + b"   ", np.uint8).astype(np.uint32)
        gram = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        yield a, gram, np.concatenate([[0], np.cumsum([len(t) for t in encoded[a:b]])])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each n-gram stands in the texts of each language: lang, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            texts, langs = given.column(0).to_pylist(), np.array(given.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                for _, gram, _ in _grams([texts[k] for k in np.flatnonzero(langs == lang)]):
                    found, n = np.unique(gram, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "gram": found.astype(np.int64), "n": n})

    rows = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    return rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilter:
    """The bit-sliced filter: ``slots`` has one row per slot and a 64-bit word per 64 languages."""

    def __init__(self, langs: list[str], grams: np.ndarray, lang_of: np.ndarray):
        self.langs = langs
        self.slots_mask = np.uint64((1 << max(10, (SLOTS_PER_GRAM * len(set(grams.tolist()))).bit_length())) - 1)
        self.slots = np.zeros((int(self.slots_mask) + 1, max(1, -(-len(langs) // 64))), np.uint64)
        for at in self._places(grams):
            np.bitwise_or.at(self.slots, (at, lang_of // 64), np.uint64(1) << (lang_of % 64).astype(np.uint64))
        filled = np.array([np.count_nonzero(self._bit(self.slots, k)) for k in range(len(langs))])
        self.false_rate = (filled / len(self.slots)) ** HASHES

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        hashed = mix(grams.astype(np.uint64) + np.uint64(0x51ED270B))
        for k in range(HASHES):
            yield (hashed >> np.uint64(21 * k)) & self.slots_mask if k < 2 else mix(hashed) & self.slots_mask

    @staticmethod
    def _bit(slots: np.ndarray, k: int) -> np.ndarray:
        return (slots[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text and language, the share of n-grams that the language has, without false positives."""
        out = np.zeros((len(texts), len(self.langs)))
        for first, gram, at in _grams(texts):
            mask = None
            for place in self._places(gram):
                mask = self.slots[place] if mask is None else mask & self.slots[place]
            size = np.diff(at)
            for k in range(len(self.langs)):
                hits = np.add.reduceat(self._bit(mask, k).astype(np.int32), at[:-1])
                rate = self.false_rate[k]
                out[first : first + len(size), k] = np.clip((hits / size - rate) / (1 - rate), 0, 1)
        return out


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """A filter from the text and lang of ``docs``; rows with a null in either teach nothing.

    All texts are counted on the cluster.  Only the n-grams that pass the two
    rates come to the driver, at most 1 / LEAST_RATE for each language.
    """
    counts = count_ngrams(docs)
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(total), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    rates = rates.where(F.col("rate") >= LEAST_RATE)
    best = rates.groupBy("gram").agg(F.max("rate").alias("best"))
    kept = rates.join(best, "gram").where(F.col("rate") >= LEAST_RATIO * F.col("best")).select("lang", "gram").toPandas()
    langs = sorted(kept["lang"].unique())
    return LanguageFilter(langs, kept["gram"].to_numpy(np.int64), np.searchsorted(langs, kept["lang"].to_numpy(str)).astype(np.int64))


def identify_language(spark: SparkSession, docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    ``score`` is the winner's part of all shares.  A null text or one without a
    letter is ``und`` with score 0; so is every text if no language was
    learned.  If no language knows any n-gram of a text, or several tie, the
    first by name wins.
    """
    known = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = known.value
        for given in batches:
            texts = given.column(1).to_pylist()
            lang, score = ["und"] * len(texts), np.zeros(len(texts))
            some = [k for k, t in enumerate(texts) if t and any(map(str.isalpha, t))] if filter_.langs else []
            if some:
                shares = filter_.shares([texts[k] for k in some])
                best = shares.argmax(1)
                score[some] = shares.max(1) / np.maximum(shares.sum(1), 1e-12)
                for k, b in zip(some, best):
                    lang[k] = filter_.langs[b]
            yield pa.RecordBatch.from_pydict({"doc_id": given.column(0), "lang_pred": lang, "score": np.clip(score, 0, 1)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")
