"""Token ids of whole texts, with the ids of frequent words remembered by each worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# A piece is a run of letters and digits, or a run of other characters, with the spaces and line feeds before
# it. A run that ends with an apostrophe takes the next letters along ('s, 't). No token spans the end of a
# piece, so a text's ids are those of its pieces in a row.
PIECE = re.compile(r"[ \n]*(?:[^\W_]+|(?:[^\w \n]|_)+(?:(?<=')[^\W_]+)?)|[ \n]+$")
REMEMBERED_PIECES = 1_000_000


class _WholeText(Exception):
    """A piece whose ids depend on its neighbours."""


class WordCachingTokenizer(dict):
    """Byte-level BPE through the tokenizers library, asking it once for each distinct piece of text.

    The dictionary maps pieces to their ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.encode_special_tokens = True  # a text that spells a special token is ordinary text

    def _ask(self, text: str) -> bytes:
        return np.array(self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece[-1].isspace() and piece.strip(" \n"):
            raise _WholeText  # other white space before a space would belong to one token with it
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = self._ask(piece)
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL and empty texts have none."""
        encoded = []
        for text in texts:
            try:
                encoded.append(b"".join(map(self.__getitem__, PIECE.findall(text or ""))))
            except _WholeText:
                encoded.append(self._ask(text))
        return encoded


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordCachingTokenizer:
    """The worker's tokenizer for a vocabulary file."""
    return WordCachingTokenizer(path)
