"""Token ids of whole texts, remembering the ids of pieces seen before.

A pre-tokenizer never joins characters across the start of a run of white
space, so the ids of a text are the ids of its white-space pieces in order.
Most pieces repeat, and each is given to the tokenizer once per process.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

#: A word with the space before it, or white space that no word takes.
PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: A Latin word and the signs after it, which tokenizers take apart just there.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD_AND_SIGNS = re.compile(f"( ?[{LATIN}]+)([-.,;:!?)\"]*)")
#: Characters of remembered pieces after which older ones start to be forgotten.
MEMORY_CHARS = 4_000_000


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Texts with a special token's own string, or with one of the four control
    characters that Python alone counts as white space, are encoded in one go.
    """

    def __init__(self, tokenizer_file: str, end_id: int | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(["[\x1c-\x1f]", *special]))
        spaces_count = bool(self.tokenizer.encode(" a b", add_special_tokens=False).ids != self._ids("a") + self._ids("b"))
        self.split = PIECES.findall if spaces_count else str.split
        self.lower = self._ids("A") == self._ids("a")
        self.model, self.table = self.tokenizer.model, byte_characters()
        self.end = b"" if end_id is None else pack_ids([end_id])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chars = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece; words and signs skip the tokenizer's own splitting, which costs most of its time."""
        found = WORD_AND_SIGNS.fullmatch(piece)
        if not found:
            return pack_ids(self._ids(piece))
        word, signs = found.groups()
        if signs and word in self.known:
            return self.known[word] + (self.known.get(signs) or self._tokens(signs))
        return self._tokens(word.lower() if self.lower else word) + (self._tokens(signs) if signs else b"")

    def _tokens(self, text: str) -> bytes:
        shown = text.encode().decode("latin-1").translate(self.table)
        return pack_ids([t.id for t in self.model.tokenize(shown)])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: none), then the end id if there is one."""
        if not text:
            return self.end
        if self.whole.search(text):
            return pack_ids(self._ids(text)) + self.end
        pieces = self.split(text)
        known, older = self.known, self.older
        for piece in set(pieces).difference(known):
            known[piece] = older.get(piece) or self._piece(piece)
            self.chars += len(piece)
        ids = b"".join(map(known.__getitem__, pieces)) + self.end
        if self.chars > MEMORY_CHARS:
            self.known, self.older, self.chars = {}, known, 0
        return ids


@lru_cache(maxsize=1)
def task_encoder(tokenizer_file: str, end_id: int | None = None) -> PieceEncoder:
    """The encoder of this Python process, which later tasks find with all that it remembers."""
    return PieceEncoder(tokenizer_file, end_id)
