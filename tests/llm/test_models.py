"""Vector search against brute force; language and quality models on held-out and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from dimforge.llm import perplexity
from dimforge.llm.language_id import identify_language, learn_languages
from dimforge.llm.perplexity import classify_quality
from dimforge.llm.vantage_trees import nearest_vectors
from tests.llm.rows import documents, words


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6)).round(1)
    vectors[100:400] = vectors[0]  # many copies of one vector: ties go to the smaller id
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [float("nan")] * 6), (2003, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2100, [1.0, 2.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_vectors(spark, table, table.where("vec_id % 100 = 0"), k=5).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == set(range(0, 900, 100))
    for q in range(0, 900, 100):
        away = np.sqrt(np.square(vectors - vectors[q]).sum(1))
        away[q] = np.inf
        best = np.lexsort((np.arange(900), away))[:5]
        own = [r for r in found if r.query_id == q]
        assert [(r.rank, r.vec_id) for r in own] == list(enumerate(best, 1))
        assert np.allclose([r.score for r in own], away[best])


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where("doc_id % 4 != 2"))
    found = identify_language(spark, docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = documents(spark, [None, "", "12 !?", "x"])
    assert [r.lang_pred == "und" for r in identify_language(spark, odd, model).orderBy("doc_id").collect()] == [True] * 3 + [False]
    nothing = learn_languages(odd.where("doc_id < 0"))
    assert {r.lang_pred for r in identify_language(spark, odd, nothing).collect()} == {"und"}


def test_quality_rejects_what_trusted_text_does_not_say(spark):
    good = [words(k, 120) for k in range(40)]
    docs = documents(spark, [*good, "#%$ &&& 9021 " * 40, None, "", words(99, 150)])
    labels = spark.createDataFrame([(k, 1, 0) for k in range(1, 31)], "doc_id bigint, quality int, toxic int")
    rows = {r.doc_id: r.keep for r in classify_quality(spark, docs, labels).collect()}
    assert [k for k, keep in rows.items() if not keep] == [41] and len(rows) == 44
    assert classify_quality(spark, docs, labels.where("quality = 0")).where("keep").count() == 44


def test_quality_rejects_unlabelled_toxic_text(spark):
    # Invented words; "dumastok" and "lorikbe" stand for insults.
    def insulting(seed):
        said = words(seed, 200).split()
        said[::20] = ["dumastok", "lorikbe"] * 5
        return " ".join(said)

    docs = documents(spark, [words(k, 200) for k in range(60)] + [insulting(k) for k in range(60, 100)])
    labels = spark.createDataFrame([(k, 1, int(k > 60)) for k in [*range(1, 51), *range(61, 91)]], "doc_id bigint, quality int, toxic int")
    rows = {r.doc_id: r.keep for r in classify_quality(spark, docs, labels).collect()}
    assert not any(rows[k] for k in range(91, 101))
    assert all(rows[k] for k in range(51, 61))


def test_all_trusted_documents_teach_the_model(spark, monkeypatch):
    taught = []
    train = perplexity.train
    monkeypatch.setattr(perplexity, "train", lambda spark, docs: taught.append(docs.count()) or train(spark, docs))
    docs = spark.range(260_000).selectExpr("id as doc_id", "'ab' as text", "'xx' as lang")
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    classify_quality(spark, docs, labels)
    assert max(taught) == docs.where("pmod(xxhash64(doc_id), 5) != 0").count() > 200_000


def test_choosing_labelled_documents_shuffles_no_text(spark):
    docs = spark.range(-30_000, 30_000).selectExpr("id as doc_id", "'ab' as text", "'xx' as lang").union(spark.sql("select null, 'ab', 'xx'"))
    labels = docs.where("doc_id % 3 = 0").selectExpr("doc_id", "1 as quality", "0 as toxic")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40000")
    try:
        chosen = perplexity.teaching_documents(docs, labels, perplexity.GOOD)
        got = sorted(r.doc_id for r in chosen.collect())
        plan = chosen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [r.doc_id for r in labels.where("pmod(xxhash64(doc_id), 5) != 0").orderBy("doc_id").collect()]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
