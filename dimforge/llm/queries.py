"""Training-data jobs over the tables of a folder: documents, embeddings, pages, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.decontamination import find_leaks
from dimforge.llm.language_id import identify_language, learn_languages
from dimforge.llm.line_dedup import remove_repeated_lines
from dimforge.llm.merge_replay import decode_texts, encode_texts
from dimforge.llm.ngram_join import near_duplicates
from dimforge.llm.packing import pack_documents
from dimforge.llm.perplexity import classify_quality
from dimforge.llm.repeated_spans import repeated_span_report
from dimforge.llm.vantage_trees import nearest_vectors
from dimforge.llm.web_archive import archive_pages


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, which every machine has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vec_id."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(spark, vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is marked ``held_out``."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_language(spark, docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates, the copies of its words and its number of links."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the words of a benchmark item, with the item and how much of it they cover."""
    return find_leaks(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after repeated lines were removed, and how many were."""
    return remove_repeated_lines(spark, _table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every page, read back from compressed web archives."""
    return archive_pages(spark, _table(spark, data_dir, "pages"))


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats over 400 bytes or more, and a checksum of what is left."""
    return repeated_span_report(spark, _table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's threshold keeps it."""
    return classify_quality(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1 to 2048 tokens, none of which is padded or crosses documents."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def multilingual_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's ids in the multilingual vocabulary, and of the bytes they stand for."""
    ranks_file = tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = decode_texts(encode_texts(_table(spark, data_dir, "documents"), ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
