"""Manifests, periodic runs and merge replay against plain versions on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from dimforge.llm.merge_replay import SPLIT, TextEncoder, decode_texts, encode_texts, read_ranks
from dimforge.llm.merkle_manifest import SIZES, address, build_manifest, check_rows, row_digest
from dimforge.llm.periodic_runs import collapse_periodic_runs, find_runs
from dimforge.llm.queries import tokenizer
from tests.llm.rows import documents, words


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_siblings(nodes):
    """The root over ``nodes`` and for each the digests beside its way up."""
    beside, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for k in members[own]:
                    beside[k].append("".join(nodes[other] for other in run if other != own))
        members = [[k for own in run for k in members[own]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


def test_node_addresses_fill_each_tree_once():
    for levels in range(1, 6):
        at = [address(level, np.arange(8**level), levels) for level in range(levels)]
        assert sorted(np.concatenate([np.atleast_1d(a + np.zeros(8**k, int)) for k, a in enumerate(at)])) == list(range(SIZES[levels]))


def test_manifest_equals_plain_trees(spark):
    rng = random.Random(4)
    langs = [None, "", "é", "z", "aa"] + [f"l{k}" for k in range(7)]
    # The first language has more leaves than a block; one doc_id stands twice, one is null.
    rows = [(k, None if k < 4200 else rng.choice(langs), rng.choice(["x", None, "é b"])) for k in range(4700)]
    rows += [(77, None, "twice"), (None, "z", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("block", F.lit(1))
    changed = F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    given = docs.repartition(5).select("doc_id", "lang", "block", row_digest("doc_id", "text").alias("digest"), row_digest("doc_id", changed).alias("seen"))
    found = {(r.doc_id, r.leaf): r for r in check_rows(build_manifest(spark, given), "seen").collect()}
    assert len(found) == len(rows)
    trees = {}
    for doc_id, lang, text in rows:
        trees.setdefault(lang, []).append((-1 if doc_id is None else doc_id, leaf(doc_id, text), doc_id, text))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    grown = {name: root_and_siblings([node for _, node, _, _ in sorted(trees[name])]) for name in names}
    root, above = root_and_siblings([grown[name][0] for name in names])
    for k, name in enumerate(names):
        for (_, node, doc_id, text), beside in zip(sorted(trees[name]), grown[name][1]):
            row = found[doc_id, node]
            same = text is None or text.upper() == text or doc_id is None or doc_id % 5 != 0
            assert (row.subroot, row.root, row.proof) == (grown[name][0], root, beside + above[k])
            assert row.verified == same == (row.folded_root == root)


def test_manifest_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id bigint, lang string, digest binary")
    manifest = build_manifest(spark, rows)
    assert manifest.root is None and check_rows(manifest).count() == 0


def plain_runs(words, least=6, repeats=4):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                own = words[start:end]
                smaller = any(all(a == b for a, b in zip(own, own[p:])) for p in range(1, period))
                if length >= max(least, repeats * period) and not smaller:
                    found.append((start, length, period))
                start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def thue_morse(n):
    return ["ab"[bin(k).count("1") % 2] for k in range(n)]


def periodic_texts():
    rng = random.Random(9)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x y " * 9, words(1, 3000), " ".join(thue_morse(3000))]
    for _ in range(150):
        text = []
        while len(text) < rng.randint(5, 120):
            part = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 9))
            text += part * rng.randint(1, 7)
        texts.append(rng.choice([" ", "\n", " \r\n "]).join(text[: rng.randint(1, 150)]))
    return texts + ["a b c d e f g " * 400 + "end " * 30]


def test_periodic_runs_equal_all_periods_tried(spark):
    texts = periodic_texts()
    rows = collapse_periodic_runs(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(own) if len(own) <= 150 else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == runs
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.strongest and tuple(row.strongest)) == best
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.text == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert rows[7].runs == rows[8].runs == [] and [tuple(r) for r in rows[-1].runs] == [(0, 2800, 7), (2800, 30, 1)]


def test_runs_of_one_text_end_with_it():
    words_, ends = np.array([1, 1, 1, 1, 1, 1, 1, 1]), np.array([4] * 4 + [8] * 4)
    assert find_runs(words_, ends, 4, 4).tolist() == [[0, 4, 1], [4, 4, 1]]


def test_merge_replay_gives_the_ids_of_the_library(spark):
    ranks_file = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(ranks_file)
    library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    signs = ["ab", "aàéß ½²Ⅷ日本語՘Ᲊ\U00013460", "'s'll 12  \t\r\n\x1c\x1f\x85　x", "aAbB' ,.!"]
    texts = [None, "", "<|endoftext|>", "x" * 3000, "word " * 300_000] + ["".join(rng.choices(rng.choice(signs), k=rng.randint(1, 60))) for _ in range(800)]
    rows = decode_texts(encode_texts(documents(spark, texts), ranks_file), ranks_file).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_later_merges_of_lower_rank_come_first():
    # "bc" is learned last, but "abcd" before it: the second "bc" waits until the first "a" + "bc" is done.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"abca": 257, b"bc": 258, b"cab": 259}
    library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(500)]
    for text, ids in zip(texts, TextEncoder(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
