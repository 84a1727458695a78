"""Text quality by perplexity under an n-gram model of trusted text, and toxicity against a model of toxic text.

Both models are interpolated modified Kneser-Ney over bytes.  Their counts, contexts
and discounts are tables that Spark builds and joins; no machine holds a
model.  Documents are scored in blocks: a block asks for the n-grams that it
holds, the join with the model answers, and the block's texts are then scored
in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.shingles import chunks
from dimforge.sources.storage import materialize

#: Bytes in an n-gram.
ORDER = 4
#: Bytes of text in a block.
BLOCK_BYTES = 12 << 20
#: Bytes of a stretch that is compared under both models, about an insult with its spaces.
STRETCH = 12
#: Share of the stretches of a toxic text that are taken to be toxic themselves.
TOXIC_SHARE = 0.02
#: Bytes without evidence that are added to each text, so a few odd letters don't make it toxic.
NEUTRAL_BYTES = 200

#: Labels of documents that are good and not toxic, and of toxic ones.
GOOD, TOXIC = "quality = 1 and coalesce(toxic, 0) = 0", "toxic = 1"


def _grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of texts: the first one's position, the n-gram that ends at each byte, and where texts start.

    Each text stands after ``ORDER - 1`` zero bytes, so its first byte has a context too.
    """
    encoded = [b"\0" * (ORDER - 1) + (t or "").encode() for t in texts]
    for a, b in chunks([len(t) for t in encoded]):
        data = np.frombuffer(b"".join(encoded[a:b]), np.uint8)
        gram = np.zeros(len(data), np.uint32)
        for k in range(ORDER):
            gram[ORDER - 1 :] |= data[k : len(data) - ORDER + 1 + k].astype(np.uint32) << np.uint32(8 * (ORDER - 1 - k))
        size = np.array([len(t) for t in encoded[a:b]])
        starts = np.cumsum(size) - size
        real = np.ones(len(data), bool)
        for k in range(ORDER - 1):
            real[starts + k] = False
        yield a, gram[real], np.concatenate([[0], np.cumsum(size - ORDER + 1)])


def key_of(order: int, gram):
    """One number for an n-gram of any order up to ORDER, for numpy arrays and for columns."""
    return gram + (order << 40)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each n-gram stands in the texts of ``docs``: gram, c."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for _, gram, _ in _grams(given.column(0).to_pylist()):
                found, n = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": found.astype(np.int64), "c": n})

    return docs.select("text").mapInArrow(count, "gram bigint, c bigint").groupBy("gram").agg(F.sum("c").alias("c"))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two and more."""
    row = counts.agg(*[F.count(F.when(F.col("c") == k, 1)) for k in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(1, n) for n in row)
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(k - 0.05, max(0.05, d)) for k, d in enumerate(found, 1))


def train(spark: SparkSession, trusted: DataFrame) -> DataFrame:
    """The model of the texts of ``trusted``: key, p (the n-gram's probability) and backoff (its weight as a context).

    Lower orders count in how many different contexts an n-gram stands.  An
    empty ``trusted`` gives an empty model, under which all bytes are equally
    likely.
    """
    counts = {ORDER: materialize(spark, count_ngrams(trusted), "ngrams").df}
    for order in range(ORDER - 1, 0, -1):
        shorter = (F.col("gram") % (1 << 8 * order)).alias("gram")
        counts[order] = materialize(spark, counts[order + 1].groupBy(shorter).agg(F.count(F.lit(1)).alias("c")), "ngrams").df
    model, tables = None, []
    for order in range(1, ORDER + 1):
        d1, d2, d3 = _discounts(counts[order])
        off = F.when(F.col("c") == 1, d1).when(F.col("c") == 2, d2).otherwise(d3)
        rows = counts[order].withColumn("context", F.shiftright("gram", 8))
        contexts = rows.groupBy("context").agg(F.sum("c").alias("total"), (F.sum(off) / F.sum("c")).alias("weight"))
        rows = rows.join(contexts, "context").withColumn("own", (F.col("c") - off) / F.col("total"))
        if model is None:
            model = rows.select("gram", (F.col("own") + F.col("weight") / 256).alias("p"))
        else:
            shorter = model.select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
            rows = rows.withColumn("shorter", F.col("gram") % (1 << 8 * (order - 1))).join(shorter, "shorter")
            model = rows.select("gram", (F.col("own") + F.col("weight") * F.col("lower")).alias("p"))
        model = materialize(spark, model, "ngram_model").df
        tables.append(model.select(key_of(order, F.col("gram")).alias("key"), "p", F.lit(None).cast("double").alias("backoff")))
        tables.append(contexts.select(key_of(order - 1, F.col("context")).alias("key"), F.lit(None).cast("double").alias("p"), F.col("weight").alias("backoff")))
    both = reduce(DataFrame.unionByName, tables).groupBy("key").agg(F.max("p").alias("p"), F.max("backoff").alias("backoff"))
    return materialize(spark, both, "ngram_model").df


def train_both(spark: SparkSession, trusted: DataFrame, toxic: DataFrame) -> DataFrame:
    """The models of two sets of texts in one table: key, p and backoff, toxic_p and toxic_backoff."""
    other = train(spark, toxic).withColumnsRenamed({"p": "toxic_p", "backoff": "toxic_backoff"})
    return materialize(spark, train(spark, trusted).join(other, "key", "full"), "ngram_model").df


class Answers:
    """The part of a model that a block asked for."""

    def __init__(self, key: np.ndarray, p: np.ndarray, backoff: np.ndarray):
        order = np.argsort(key)
        self.key = np.concatenate([key[order], [np.iinfo(np.int64).max]])
        self.p, self.backoff = (np.concatenate([v[order], [np.nan]]) for v in (p, backoff))
        self.empty = bool(np.isnan(self._find(self.backoff, key_of(0, np.zeros(1, np.int64)))[0]))

    def _find(self, values: np.ndarray, key: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.key, key)
        return np.where(self.key[at] == key, values[at], np.nan)

    def probability(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of each n-gram's last byte after the others."""
        if order == 0:
            return np.full(len(gram), 1 / 256)
        p = self._find(self.p, key_of(order, gram))
        new = np.isnan(p)
        if new.any():
            weight = np.nan_to_num(self._find(self.backoff, key_of(order - 1, gram[new] >> 8)), nan=1.0)
            p[new] = weight * self.probability(gram[new] % (1 << 8 * (order - 1)), order - 1)
        return p


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that each block's texts need, each once for some megabytes of text."""
    for given in batches:
        blocks, texts = given.column(0).to_numpy(), given.column(2).to_pylist()
        for block in np.unique(blocks):
            needed = np.zeros(0, np.uint32)
            for _, gram, _ in _grams([texts[k] for k in np.flatnonzero(blocks == block)]):
                needed = np.union1d(needed, gram)
            parts, gram = [key_of(0, np.zeros(1, np.int64))], needed.astype(np.int64)
            for order in range(ORDER, 0, -1):
                parts += [key_of(order, gram), key_of(order - 1, np.unique(gram >> 8))]
                gram = np.unique(gram % (1 << 8 * (order - 1)))
            key = np.unique(np.concatenate(parts))
            yield pa.RecordBatch.from_pydict({"block": np.full(len(key), block), "key": key})


def _toxic_evidence(ratio: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How much the stretch up to each byte speaks for a text with some toxic stretches, from the log-ratios of its bytes."""
    total = np.concatenate([[0], np.cumsum(ratio)])
    end = np.arange(1, len(total))
    begin = np.maximum(end - STRETCH, np.repeat(starts[:-1], np.diff(starts)))
    return np.logaddexp(math.log(1 - TOXIC_SHARE), math.log(TOXIC_SHARE) + total[end] - total[begin])


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The surprise of a block's texts, and the evidence that they are toxic."""
    key = answers["key"].to_numpy().astype(np.int64)
    model, toxic = (Answers(key, *(answers[f"{of}{c}"].to_numpy().astype(float) for c in ("p", "backoff"))) for of in ("", "toxic_"))
    nats, evidence, size = np.zeros(texts.num_rows), np.zeros(texts.num_rows), np.zeros(texts.num_rows, np.int64)
    for first, gram, starts in _grams(texts["text"].to_pylist()):
        known, which = np.unique(gram, return_inverse=True)
        known = known.astype(np.int64)
        surprise = -np.log(model.probability(known))
        n = np.diff(starts)
        some = np.flatnonzero(n)
        size[first : first + len(n)] = n
        if len(some):
            nats[first + some] = np.add.reduceat(surprise[which], starts[some])
            if not toxic.empty:
                ratio = np.log(toxic.probability(known)) + surprise
                evidence[first + some] = np.add.reduceat(_toxic_evidence(ratio[which], starts), starts[some])
    rate = pa.array(evidence / (size + NEUTRAL_BYTES), mask=(size == 0) | toxic.empty)
    return pa.table({"doc_id": texts["doc_id"], "lang": texts["lang"], "nats": nats, "bytes": size, "toxicity": rate})


def surprise(docs: DataFrame, model: DataFrame) -> DataFrame:
    """What both models make of every row of ``docs`` (doc_id, lang, text): doc_id, lang, nats, bytes and toxicity.

    ``nats`` is the negative log-probability of the text under the model of
    trusted text, 0 without text.  ``toxicity`` is the evidence for each byte
    that some stretches are toxic, null without text or a model of toxic text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("bigint")
    dealt = docs.select(block.alias("block"), F.col("doc_id").cast("bigint"), "text", F.col("lang").cast("string")).repartition(blocks, "block")
    asked = dealt.mapInArrow(_ask, "block bigint, key bigint").distinct()
    answers = asked.join(model, "key").select("block", *model.columns)
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_score, "doc_id bigint, lang string, nats double, bytes bigint, toxicity double")
    )


def labelled(labels: DataFrame, kind: str, held_out: bool) -> DataFrame:
    """Ids whose labels are of a ``kind``, GOOD or TOXIC: a fifth of them if ``held_out``, otherwise the rest."""
    ids = labels.where(kind).select(F.col("doc_id").cast("bigint")).distinct()
    return ids.where((F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0) == F.lit(held_out))


def teaching_documents(docs: DataFrame, labels: DataFrame, kind: str) -> DataFrame:
    """All documents that teach the model of a ``kind``.

    Their ids are written first, 64 neighbouring ones as the bits of one number: Spark then knows their size, and
    shuffles no text as long as they can be broadcast.
    """
    doc_id = F.col("doc_id").cast("bigint")
    word, bit = F.shiftright(doc_id, 6), doc_id.bitwiseAND(63).cast("int")
    ids = labelled(labels, kind, held_out=False).groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_ids"))
    ids = materialize(docs.sparkSession, ids, "labelled").df
    return docs.join(ids, word == F.col("_word")).where(F.getbit("_ids", bit) == 1).select(docs.columns)


def classify_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    quantile: float = 0.99,
    margin: float = 1.1,
    prior_bytes: int = 64,
) -> DataFrame:
    """The quality of every row of ``docs`` (doc_id, lang, text).

    Returns doc_id, lang, perplexity, threshold, toxicity, toxicity_threshold and keep.

    The models learn from documents that ``labels`` (doc_id, quality, toxic)
    call good and toxic, but for a fifth of each.  A language's threshold is the
    ``quantile`` of the perplexity of its good documents in that fifth, times
    ``margin``; languages without any use that of all, and a null lang is a
    language too.  A text is scored as if
    ``prior_bytes`` more of its language's median came with it, so a few odd
    letters don't reject it.  The threshold of toxicity is the ``quantile`` of
    the good documents too; where nearly all toxic ones lie higher, it is
    halfway to them.  Documents without text are kept, as are all if
    too little is labelled good.
    """
    model = train_both(spark, *(teaching_documents(docs, labels, kind) for kind in (GOOD, TOXIC)))
    scores = materialize(spark, surprise(docs, model), "surprise").df.withColumn("group", F.coalesce("lang", F.lit("")))
    kinds = [labelled(labels, kind, held_out=True).withColumn("good", F.lit(kind == GOOD)) for kind in (GOOD, TOXIC)]
    known = scores.where("bytes > 0").join(reduce(DataFrame.unionByName, kinds), "doc_id")
    rate = F.col("nats") / F.col("bytes")
    trusted = known.where("good")
    centre = trusted.groupBy("group").agg(F.percentile_approx(rate, 0.5, 10000).alias("centre"))
    all_centre = trusted.agg(F.percentile_approx(rate, 0.5, 10000).alias("all_centre"))

    def smoothed(rows: DataFrame) -> DataFrame:
        middle = F.coalesce("centre", "all_centre")
        rows = rows.join(F.broadcast(centre), "group", "left").join(F.broadcast(all_centre))
        value = F.exp((F.col("nats") + prior_bytes * middle) / (F.col("bytes") + prior_bytes))
        return rows.withColumn("perplexity", F.when(F.col("bytes") > 0, value)).drop("centre", "all_centre")

    def limit(column: str, share: float, good: bool = True) -> Column:
        return F.percentile_approx(F.when(F.col("good") == good, F.col(column)), share, 10000)

    clean = limit("toxicity", quantile)
    toxic_limit = F.greatest(clean, (clean + limit("toxicity", 0.05, good=False)) / 2)
    known = smoothed(known)
    limits = known.groupBy("group").agg((limit("perplexity", quantile) * margin).alias("own"), toxic_limit.alias("own_toxic"))
    all_limits = known.agg((limit("perplexity", quantile) * margin).alias("all"), toxic_limit.alias("all_toxic"))
    rows = smoothed(scores).join(F.broadcast(limits), "group", "left").join(F.broadcast(all_limits))
    rows = rows.withColumns({"threshold": F.coalesce("own", "all"), "toxicity_threshold": F.coalesce("own_toxic", "all_toxic")})
    within = [F.coalesce(F.col(c) <= F.col(t), F.lit(True)) for c, t in (("perplexity", "threshold"), ("toxicity", "toxicity_threshold"))]
    return rows.select("doc_id", "lang", "perplexity", "threshold", "toxicity", "toxicity_threshold", (within[0] & within[1]).alias("keep"))
