"""Whole texts to token ids, with a byte-pair vocabulary whose words are independent.

The vocabulary drops white space and never joins characters across it, so a text's ids
are its chunks' ids in order. Each worker remembers the chunks it has met: a
corpus repeats most of its words, and the library takes far longer for a word than
a look-up does.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

END_ID = 1
#: Chunks a worker remembers before it starts afresh; bounds its memory to some 150 MB.
CACHED_CHUNKS = 1_000_000
LONGEST_CACHED = 64

#: Byte-level vocabularies write each byte as a visible character: printable Latin-1 as
#: it is, the other bytes as the characters from U+0100 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in _VISIBLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)
}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkIds(dict):
    """Little-endian unsigned 32-bit ids, as bytes, of each chunk between spaces."""

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        #: Each id as it is stored, made once.
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1] in ".," and chunk[:-1].lower().isalpha():
            ids = self[chunk[:-1]] + self[chunk[-1]]
        elif chunk.isascii():
            ids = (self._word(chunk) if chunk.islower() else self[chunk.lower()]) if chunk.isalpha() else self._any(chunk)
        else:
            low = unicodedata.normalize("NFC", chunk).lower()
            # Beyond Latin letters, lower-casing can depend on the Unicode version or context.
            plain = low.isalpha() and max(low) < "ɐ" and max(chunk) < "ɐ"
            ids = self._word("".join(map(BYTE_CHARS.__getitem__, low.encode()))) if plain else self._any(chunk)
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
                self[""] = b""
            self[chunk] = ids
        return ids

    def _word(self, visible: str) -> bytes:
        """One word that the vocabulary's splitting rule leaves whole, with its bytes as characters."""
        packed = self.packed
        return b"".join([packed[t.id] for t in self.model.tokenize(visible)])

    def _any(self, chunk: str) -> bytes:
        packed = self.packed
        return b"".join([packed[i] for i in self.tokenizer.encode(chunk, add_special_tokens=False).ids])


@lru_cache(maxsize=1)
def chunk_ids(path: str) -> ChunkIds:
    """The worker's one cache for the vocabulary at ``path``."""
    return ChunkIds(path)


def encode(text: str | None, path: str) -> bytes:
    """The ids of a whole text (null: empty) and the end id, as little-endian 32-bit integers."""
    chunks = (text or "").replace("\n", " ").split(" ")
    return b"".join(map(chunk_ids(path).__getitem__, chunks)) + END_ID.to_bytes(4, "little")
