"""Near duplicates, repeated lines, repeated spans and benchmark leaks against brute force."""

import hashlib
from collections import Counter

import numpy as np

from dimforge.llm import repeated_spans
from dimforge.llm.decontamination import drop_leaking, find_leaks
from dimforge.llm.line_dedup import remove_repeated_lines
from dimforge.llm.ngram_join import band_shape, keep_one_of_each_class, near_duplicates
from dimforge.llm.repeated_spans import repeated_span_report
from tests.llm.rows import DOCS, documents, words


def jaccard(a, b):
    grams = lambda t: {tuple(w[i : i + 5]) for w in [t.split()] for i in range(max(1, len(w) - 4))}
    return len(grams(a) & grams(b)) / len(grams(a) | grams(b))


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 200)
    changed = base.split()
    changed[50] = changed[120] = "zzz"
    far = base.split()
    far[::12] = ["yyy"] * len(far[::12])
    texts = [base, " ".join(changed), base, " ".join(far), words(2, 200), "one two", "one two", None, "", "...", words(1, 195)]
    rows = {r.doc_id: r for r in near_duplicates(spark, documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, a in enumerate(texts, 1):
        linked = [j for j, b in enumerate(texts, 1) if i != j and a and b and "." not in a + b and jaccard(a, b) >= 0.8]
        assert rows[i].links == len(linked), i
        assert rows[i].class_id == min([i, *linked]), i
    kept = keep_one_of_each_class(spark, documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 8, 9, 10} and kept.columns == [c.split()[0] for c in DOCS.split(", ")]


def test_bands_reach_the_recall():
    bands, rows = band_shape(0.8, 0.9995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert near_duplicates(spark, none).count() == 0
    assert remove_repeated_lines(spark, none).count() == 0
    assert repeated_span_report(spark, none).count() == 0
    assert find_leaks(spark, none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_lines_within_one_edit_go(spark):
    line = words(3, 8)
    long_ = words(4, 400)  # spans several blocks
    texts = [
        f"{line}\nshort one\n\n{long_}",
        f"{line[:9]}#{line[10:]}\nshort one\n\nshort two",
        f"{line[:5]}{line[6:]}\nnew {line}",
        f"{long_[:1500]}{long_[1501:]}\n{long_[:30]}!{long_[30:]}\n{long_[:30]}!!{long_[30:]}",
        None,
        f"{line}\n{line}",
    ]
    result = remove_repeated_lines(spark, documents(spark, texts)).orderBy("doc_id").collect()
    # The line with two signs is one edit from the one with one sign, which stands earlier.
    assert [r.text for r in result] == [texts[0], "\nshort two", f"new {line}", "", None, ""]
    assert [r.lines_removed for r in result] == [0, 2, 1, 3, 0, 2]
    assert {(r.mark, r.lines) for r in result} == {(7, "own")}


def assert_every_window_is_judged(spark, texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = {r.doc_id: r for r in repeated_span_report(spark, documents(spark, texts)).collect()}
    for k, d in enumerate(data, 1):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected = (len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
        assert (rows[k].n_bytes, rows[k].n_removed, rows[k].n_spans, rows[k].kept_sha256) == expected, k


def test_repeated_spans_match_every_window(spark):
    shared, loop = words(5, 150), "ab" * 500
    texts = [f"{words(6, 40)} {shared}", f"{shared[:420]} {words(7, 90)} {shared[200:]}", shared[:399], loop, None, "é" * 300, words(8, 300)]
    assert_every_window_is_judged(spark, texts)


def test_overlapping_pieces_of_shared_texts_match_every_window(spark):
    """Texts put together from slices of a few sources, so that copies begin and end everywhere."""
    rng = np.random.default_rng(5)
    sources = [words(20 + k, 250) for k in range(4)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.integers(1, 6)):
            source, start = sources[rng.integers(4)], 50 * int(rng.integers(20))
            parts.append(source[start : start + int(rng.integers(150, 900))])
        texts.append("".join(parts))
    assert_every_window_is_judged(spark, texts + texts[:9] + [texts[0] + texts[1]])


def test_least_in_windows():
    values = np.random.default_rng(0).integers(0, 99, 500).astype(np.uint64)
    assert (repeated_spans.least_in_windows(values, 73) == [values[i : i + 73].min() for i in range(428)]).all()


def test_reordered_benchmark_passages_are_found(spark):
    item, other = words(9, 40), words(10, 30)
    w = item.split()
    texts = [f"{words(11, 50)} {' '.join(w[20:])} {words(12, 9)} {' '.join(w[:20])}", " ".join(w[:10]), words(13, 80), None, item.upper()]
    items = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (4, "too short")], "item_id bigint, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in find_leaks(spark, docs, items).collect()}
    assert set(found) == {(1, 1), (5, 1)}
    assert (found[1, 1].tiles, found[1, 1].coverage, found[5, 1].tiles) == (2, 1.0, 1)
    assert {r.doc_id for r in drop_leaking(spark, docs, items).collect()} == {2, 3, 4}
