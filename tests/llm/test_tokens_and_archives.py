"""Exact round trips of token shards and web archives, and packing."""

import base64
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm.encoding import PieceEncoder
from dimforge.llm.packing import pack_documents
from dimforge.llm.queries import tokenizer
from dimforge.llm.web_archive import archive_pages, read_page, with_first_copies, write_web_archive
from dimforge.sources.storage import materialize, scratch_path
from tests.llm.rows import documents, words

TEXTS = [
    words(1, 900), "", None, "Don't STOP  now,\n\n\tok?  ", "naïve Ärger: été-là!", "日本語 テキスト", "a\x1cb <|endoftext|> c", "x" * 300,
    "'tis 12 o'clock", " lead", "trail ", "é İstanbul ΣΑΣ", words(1, 900), "(word) word). \"word\" w.o.r.d",
]


def direct(name, text):
    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_give_the_ids_of_whole_texts():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = PieceEncoder(tokenizer(name), 1)
        for text in TEXTS * 2:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == direct(name, text), (name, text)


def test_packed_pieces_are_powers_of_two_and_complete(spark):
    rows = pack_documents(documents(spark, TEXTS), tokenizer("byte_bpe_50k.json"), longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for k, text in enumerate(TEXTS, 1):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0 for r in own)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == direct("byte_bpe_50k.json", text)


def test_web_archive_round_trip(spark):
    html = ["<p>é</p>", "<b>x</b>", "<p>é</p>", None, "", "<p>é</p>"]
    pages = spark.createDataFrame([(k, f"http://a.test/{k}" if k else None, h) for k, h in enumerate(html)], "page_id bigint, url string, html string")
    rows = archive_pages(spark, pages).orderBy("page_id").collect()
    first = [0, 1, 0, 3, 3, 0]
    for k, (row, text) in enumerate(zip(rows, html, strict=True)):
        payload = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected = ("response", None) if first[k] == k else ("revisit", first[k])
        assert (row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == (k, len(payload), digest, *expected)
    index = materialize(spark, write_web_archive(with_first_copies(pages), scratch_path(spark, "web_test")), "index").df
    place = index.where(F.col("page_id") == 1).first()
    assert read_page(place.path, place.frame, place.offset)["payload"] == b"<b>x</b>"
    assert os.environ["TOKENIZER_DIR"]
