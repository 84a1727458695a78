"""From raw documents to training sequences, one stage after the other.

Every stage takes the session, the documents that the stage before it kept and
the data folder, which holds the labels and benchmark tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.decontamination import drop_leaking
from dimforge.llm.line_dedup import remove_repeated_lines
from dimforge.llm.ngram_join import keep_one_of_each_class
from dimforge.llm.packing import pack_documents
from dimforge.llm.perplexity import classify_quality
from dimforge.llm.queries import tokenizer
from dimforge.sources.storage import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity their language's threshold allows."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected = classify_quality(spark, docs, labels).where(~F.col("keep")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier; those of which nothing is left go."""
    freed = remove_repeated_lines(spark, docs).where("lines_removed = 0 or trim(text) != ''")
    chars = {"n_chars": F.char_length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return freed.withColumns(chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each_class(spark, docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, "pipeline", name.replace(" ", "_"), uuid.uuid4().hex)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
