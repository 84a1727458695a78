"""Packing by powers of two: sequences without padding or mixed documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.encoding import task_encoder

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
#: Bytes of ids handed back to Spark at once.
BATCH_BYTES = 8 << 20


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as lengths that are powers of two, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length(), -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document of ``docs`` (doc_id, text) into sequences of 1, 2, 4 ... ``longest`` tokens.

    Each piece is a sequence of its own, so nothing is padded and no sequence
    crosses documents; ``length`` is the bucket from which a trainer draws
    batches of equal shape.  A document ends with ``end_id``; a null or empty
    text is that id alone.  Repeated documents are packed as often as they
    occur, a null doc_id stays null, and other columns are ignored.  ``ids``
    holds little-endian unsigned 32-bit ids.  Needs no shuffle.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(tokenizer_file, end_id)
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        kinds = [pa.int64()] * 4 + [pa.binary()]
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for given in batches:
            for doc_id, text in zip(given.column(0).to_pylist(), given.column(1)):
                ids = encoder.encode(text.as_py())
                n, start = len(ids) // 4, 0
                for length in binary_lengths(n, longest):
                    rows.append((doc_id, start, length, n, ids[4 * start : 4 * (start + length)]))
                    start += length
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()

    pieces = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECE_SCHEMA)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
