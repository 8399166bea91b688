"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than ASCII white space, with A-Z in lower
case.  Hashes of byte ranges come from one polynomial prefix hash modulo 2**64,
so each costs a subtraction and a product, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CHUNK_BYTES = 1 << 21
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so no two values meet."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RangeHash:
    """Hashes of any ranges of a byte array; equal bytes have equal hashes."""

    _up = powers(BASE, 1)
    _down = powers(INVERSE, 1)

    def __init__(self, data: np.ndarray) -> None:
        if len(RangeHash._up) <= len(data):
            RangeHash._up = powers(BASE, len(data) + 1)
            RangeHash._down = powers(INVERSE, len(data) + 1)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * RangeHash._up[:len(data)], out=self.prefix[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * RangeHash._down[start]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: list[str | None], lower: bool = True,
               separators: np.ndarray = _IS_SPACE) -> Words:
    """Split texts into words, at ASCII white space or at the marked bytes; null has none."""
    encoded = [(t or "").encode("utf-8") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    space = separators[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    text_start = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return Words(data, start, end, np.searchsorted(start, text_start))


def chunks(texts: list[str | None], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``size`` characters; a longer text is one slice."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text or "") > size:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text or "") + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``n``-word shingles, with the text of each.

    A text with fewer words has one shingle of all its words; one without words
    has none.  The white space between words makes no difference.
    """
    word = mixed(RangeHash(words.data)(words.start, words.end))
    count = np.diff(words.first)
    total = word.copy()
    step = powers(BASE, n)
    for j in range(1, n):
        total[:max(len(word) - j, 0)] += word[j:] * step[j]
    length = np.where(count < n, np.minimum(count, 1), count - n + 1)
    text = np.repeat(np.arange(len(count)), length)
    begin = np.repeat(np.cumsum(length) - length, length)
    at = np.repeat(words.first[:-1], length) + np.arange(len(text)) - begin
    out = total[at]
    for i in np.flatnonzero((count > 0) & (count < n)):
        own = word[words.first[i]:words.first[i + 1]]
        out[np.searchsorted(text, i)] = (own * step[:len(own)]).sum(dtype=np.uint64)
    return mixed(out), text
