"""Hashes of words and word n-grams for many texts at once.

A word is a run of ASCII letters and digits and of non-ASCII characters, after
lower-casing.  Equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Bytes of text that are hashed together; a longer text is hashed by itself.
CHUNK_BYTES = 1 << 20

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n``, modulo 2^64."""
    have = _powers.get(int(base))
    if have is None or len(have) <= n:
        have = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * CHUNK_BYTES:
            _powers[int(base)] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of ``data`` (bytes), the empty one first."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``, wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


def chunks(sizes: list[int], most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together."""
    start = total = 0
    for k, size in enumerate(sizes):
        if total and total + size > most:
            yield start, k
            start, total = k, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of ``texts``: the first text's position, all word hashes, and where each text's words start.

    The last entry of the starts is the number of words.  Null texts have none.
    """
    encoded = [(t or "").lower().encode() for t in texts]
    for a, b in chunks([len(t) for t in encoded]):
        data = np.frombuffer(b" ".join(encoded[a:b]) + b" ", np.uint8)
        inside = IN_WORD[data]
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edge[::2], edge[1::2]
        text_at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded[a:b]])])
        yield a, span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, text_at)


def ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the word n-grams that start at each word but the last ``n - 1``."""
    size = max(0, len(word_hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * BASE + word_hashes[k : k + size]
    return mix(out)
