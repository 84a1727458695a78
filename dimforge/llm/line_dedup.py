"""Removal of lines that stand, alike or within one edit, earlier in the corpus.

Lines one edit apart become equal when a character is taken out of one or both.
So every line that may have such a neighbour emits its deletion variants as
hashed keys, equal keys are joined, and the edit distance decides.  Only
DataFrame functions are used, so everything runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.storage import materialize

#: Shorter lines are only removed if they are equal: one edit would change their meaning.
LEAST_CHARS = 20
#: Characters of a line whose variants are made together, so that very long lines cost little more a character.
BLOCK = 512
ID = ["hash", "hash2"]


def _place() -> Column:
    """What lines are ordered by."""
    return F.struct("doc_id", "line_no", "mark")


def _mark(text: str) -> Column:
    return F.hash(text)


def _half_keys(line: Column) -> Column:
    """Keys of which lines one edit apart share one.

    The common start and end of such lines hold all but one character of the
    longer one, so one of them covers half of it.  A line is taken as the longer
    one and as the shorter one of a pair.
    """
    keys = []
    for longer in (F.char_length(line), F.char_length(line) + 1):
        half = ((longer - 1) / 2).cast("int")
        keys += [F.xxhash64(longer, F.left(line, half)), F.xxhash64(longer, F.right(line, half), F.lit("end"))]
    return F.array(*keys)


def _lines(docs: DataFrame, *more: Column) -> DataFrame:
    """One row per line that isn't blank: its place, two hashes, and ``more`` columns made of ``line``."""
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint"), _mark("text").alias("mark"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return rows.where(F.trim("line") != "").select(
        "doc_id", "mark", "line_no", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2"), *more
    )


def _variants(lines: DataFrame) -> DataFrame:
    """A key for each line without each of its characters (``position`` from 1) and for the whole line (``position`` 0).

    A key names a block of the line, the text in it and what stands before and
    after.  A whole line has one for each block in which a longer line may have
    a character more.
    """
    number = F.col("b")
    blocks = lines.select("hash", "line", F.explode(F.sequence(F.lit(0), (F.char_length("line") / BLOCK).cast("int"))).alias("b"))
    rest = lambda start: F.xxhash64(F.substring("line", start, F.char_length("line")))
    blocks = blocks.select(
        "hash",
        "b",
        F.xxhash64(F.left("line", number * BLOCK)).alias("before"),
        F.substring("line", number * BLOCK + 1, F.lit(BLOCK)).alias("body"),
        rest((number + 1) * BLOCK + 1).alias("after"),
        rest((number + 1) * BLOCK).alias("after_shorter"),
    )
    places = blocks.withColumn("i", F.explode(F.sequence(F.lit(0), F.char_length("body"))))
    without = F.concat(F.left("body", F.col("i") - 1), F.substring("body", F.col("i") + 1, F.lit(BLOCK)))
    body = F.when(F.col("i") == 0, F.left("body", F.lit(BLOCK - 1))).otherwise(without)
    after = F.when(F.col("i") == 0, F.col("after_shorter")).otherwise(F.col("after"))
    return places.select("hash", F.xxhash64("b", "before", body, after).alias("key"), F.col("i").alias("position"))


def near_lines(spark: SparkSession, docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Hashes of lines with another line within one edit that stands earlier."""
    long_ = distinct.where(F.col("chars") >= LEAST_CHARS)
    keys = long_.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = keys.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = long_.join(keys.join(shared, "half").select("hash").distinct(), "hash", "left_semi").select("hash", "first")
    places = candidates.groupBy(F.col("first.doc_id").alias("doc_id"), F.col("first.mark").alias("mark")).agg(
        F.collect_list(F.struct(F.col("first.line_no").alias("line_no"), "hash", "first")).alias("wanted")
    )
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), _mark("text").alias("mark"), "text")
    # inline() makes the lines a column of their own, so that a text is split once.
    lines = (
        texts.join(places, ["doc_id", "mark"])
        .select("wanted", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
        .select("lines", F.explode("wanted").alias("w"))
        .select("w.hash", "w.first", F.get("lines", F.col("w.line_no")).alias("line"))
        .dropDuplicates(["hash"])
    )
    lines = materialize(spark, lines, "lines").df
    variants = materialize(spark, _variants(lines), "variants").df
    first = lines.select("hash", "first")
    shorter, whole = variants.where("position > 0"), variants.where("position = 0").select("key", F.col("hash").alias("other"))
    # Lines that differ in one character, at the same place: all are neighbours, so the earliest stands for them.
    again = shorter.groupBy("key", "position").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = shorter.join(again, ["key", "position"]).join(first, "hash")
    earliest = again.groupBy("key", "position").agg(F.min_by("hash", "first").alias("other"))
    changed = again.join(earliest, ["key", "position"]).select("hash", "other")
    # Lines of which one has a character more: there is one whole line for a key.
    added = shorter.join(whole, "key").select("hash", "other")
    pairs = changed.unionByName(added).unionByName(added.select(F.col("other").alias("hash"), F.col("hash").alias("other")))
    others = lines.select(F.col("hash").alias("other"), F.col("first").alias("other_first"), F.col("line").alias("other_line"))
    pairs = pairs.where("hash != other").distinct().join(lines, "hash").join(others, "other")
    near = pairs.where(F.col("other_first") < F.col("first")).where(F.levenshtein("line", "other_line", 1).between(0, 1))
    return near.select("hash").distinct()


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The lines to remove from ``docs`` (doc_id, text): doc_id, mark (of the text) and line_no from 0."""
    line = F.col("line")
    distinct = (
        _lines(docs, F.char_length(line).alias("chars"), _half_keys(line).alias("halves"))
        .groupBy(*ID)
        .agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("n"), F.first("chars").alias("chars"), F.first("halves").alias("halves"))
    )
    distinct = materialize(spark, distinct, "lines").df
    near = near_lines(spark, docs, distinct).withColumn("near", F.lit(True))
    gone = distinct.select(*ID, "first", "n").join(near, "hash", "left").where("n > 1 or near")
    return _lines(docs).join(gone, ID).where(F.col("near") | (_place() != F.col("first"))).select("doc_id", "mark", "line_no")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, and ``lines_removed`` (int) as one more column.

    A line goes if an equal one, or one within one edit (a character changed,
    added or left out), stands earlier by doc_id and place; lines under
    LEAST_CHARS characters go only if equal.  Blank lines stay.  So do null
    texts and rows with a null doc_id, which are no source either.  Rows with
    the same doc_id and text count as one document.  Other columns stay as they
    are, whatever their names; a ``lines_removed`` that was there is replaced.
    """
    gone = repeated_lines(spark, docs.select("doc_id", "text")).groupBy("doc_id", "mark").agg(F.collect_set("line_no").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), _mark("text").alias("mark"))
    rows = rows.join(gone, ["doc_id", "mark"], "left").select(
        "row", "gone", F.inline(F.array(F.struct(F.split("row.text", "\n").alias("lines"))))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    names = [c for c in docs.columns if c != "lines_removed"]
    return rows.select(
        *[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in names],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed"),
    )
