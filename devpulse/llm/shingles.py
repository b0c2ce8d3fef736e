"""Sets of word shingles as 64-bit hashes, and parity sketches of them.

A-Z count as a-z; words are parted by the space and the characters from tab to
carriage return. A text with fewer words than a shingle has its whole sequence as one.

In a parity sketch every element flips the bit it hashes to. Elements that two sets
share cancel out, so the sketches differ in at most as many bits as the sets differ in
elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Of the shortest sketches.
SKETCH_BITS = 1024
SLICE_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)

_letters = np.arange(256)
_letters[65:91] += 32
BYTE_CODES = np.random.default_rng(0).integers(1, 1 << 64, 256, dtype=np.uint64)[_letters]
WORD_BYTES = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base % (1 << 64)))
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: Iterator[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending; none for null texts and those without a word."""
    held, room = [], 0
    for text in texts:
        held.append((text or "").encode())
        room += len(held[-1])
        if room >= SLICE_BYTES:
            yield from _slice(held, size)
            held, room = [], 0
    yield from _slice(held, size)


def _slice(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edges = np.diff(np.concatenate([[False], WORD_BYTES[data]]).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # A word's hash is a polynomial of its bytes: sums up to its end less those up to its start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * _powers(int(ODD), len(data)))])
    unshift = _powers(pow(int(ODD), -1, 1 << 64), len(data))
    words = mix((sums[ends] - sums[starts]) * unshift[starts] + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    for first, last in zip(bounds, bounds[1:], strict=False):
        k, own = min(size, last - first), words[first:last]
        rolled = own[: len(own) - k + 1]
        for i in range(1, k):
            rolled = mix(rolled) + own[i : len(own) - k + 1 + i]
        yield np.unique(mix(rolled))


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """The sketch's bits in words of 64: at least two for each element, and a power of two."""
    bits = max(SKETCH_BITS, 1 << (2 * len(elements) - 1).bit_length())
    flips = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(bool), bitorder="little").view("<u8")


def folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """A row for each sketch, as long sketches would be if made with so many words at once."""
    return np.bitwise_xor.reduce(sketches.view(np.uint64).reshape(len(sketches), -1, words), axis=1)
