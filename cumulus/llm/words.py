"""Hashed words and word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: ASCII white space and punctuation, for comparisons that ignore both.
PUNCTUATED = _SPACE.copy()
PUNCTUATED[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_BYTE = np.random.default_rng(20).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 4 << 20


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = x + np.uint64(salt * 0xD1B54A32D192ED03 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts of about CHUNK_BYTES each."""
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + n > CHUNK_BYTES:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield texts.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (and the last ends)."""
    wide = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = wide.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lowered, and the place of each text's first
    word (and the number of words). ``between`` marks the bytes that separate
    words."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~between[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    first_words = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first_words
    letters = raw[inside]
    at = np.cumsum(inside)[starts] - 1
    lengths = np.diff(at, append=len(letters))
    powers = np.full(lengths.max(), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    sums = np.add.reduceat(_BYTE[letters] * powers[place], at)
    return mix(sums + lengths.astype(np.uint64)), first_words


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, its distinct n-word shingles as sorted 64-bit hashes.

    A text of fewer words is one shingle; without words it has none.
    """
    for chunk in chunks(texts):
        words, firsts = word_hashes(chunk)
        joined = words
        for k in range(1, n):  # hash of the n words from each word on
            joined = mix(joined[:-1] * _BASE + words[k:]) if len(joined) else joined
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= n:
                yield np.unique(joined[a:b - n + 1])
            elif b > a:
                yield mix(np.bitwise_xor.reduce(mix(words[a:b] + np.arange(b - a, dtype=np.uint64)),
                                                keepdims=True), int(b - a))
            else:
                yield np.zeros(0, np.uint64)
