"""Token ids of whole texts, through a public tokenizer file.

Byte-level BPE never merges across pre-tokens, so each distinct pre-token is
encoded once per worker and reused.  The split below is the tokenizer's own rule
restated for characters up to U+00FF; a text with others goes to the library
whole, so ids always equal the library's.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from operator import itemgetter

import numpy as np

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_DIGITS = "0-9²³¹¼-¾"
_SPACE = "\t-\r \u0085 "
_PIECES = re.compile(f" [{_LETTERS}]+|[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_DIGITS}]+| ?[^{_SPACE}{_LETTERS}{_DIGITS}]+"
                     f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WIDE = re.compile("[^\u0000-ÿ]")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenIds(dict):
    """Encodes texts; remembers the ids of about ``KEPT`` pre-tokens (200 bytes each)."""

    KEPT = 1_000_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.tokenize = self.library.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # of these characters, only the blank has another letter
            shown = piece.replace(" ", self.letters[32])
        else:
            shown = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        ids = self[piece] = array("I", [t.id for t in self.tokenize(shown)]).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if not text.isascii() and _WIDE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) > self.KEPT:
            # Frequent pre-tokens are met early, so the older half is the useful one.
            for piece in list(self)[self.KEPT // 2:]:
                del self[piece]
        return b"".join(itemgetter("", *_PIECES.findall(text))(self))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of one tokenizer file, loaded once per Python worker."""
    return TokenIds(path)


def tokenizer_path(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
