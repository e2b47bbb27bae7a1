"""Words and shingles of Arrow string columns as NumPy arrays.

A string column is looked at as one byte array plus document offsets, so a
batch of texts is split into words and hashed without a Python loop over
words. Texts are handled in blocks of a few megabytes; a longer text forms a
block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte value.
_BYTE_VALUES = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_blocks(column: pa.Array | pa.ChunkedArray,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets of rows in these bytes); a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document index of each word, a run of bytes other than ASCII white space."""
    inside = ~SPACE[data]
    starts_doc = np.zeros(len(data) + 1, dtype=bool)
    starts_doc[offsets] = True
    before = np.empty(len(data), dtype=bool)
    if len(data):
        before[0] = False
        before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | starts_doc[:-1]))
    after = np.empty(len(data), dtype=bool)
    if len(data):
        after[-1] = False
        after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | starts_doc[1:])) + 1
    docs = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, docs


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they lie."""
    terms = _BYTE_VALUES[data]
    terms *= _power_table(_BASE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    hashes = sums[ends] - sums[starts]
    hashes *= _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and where each document's begin."""
    data = LOWER[data]
    starts, ends, _ = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    rolled = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        rolled = mix(rolled * np.uint64(3) + hashes[k:k + len(rolled)])
    return rolled


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each document the sorted distinct hashes of its shingles of so many lower-cased words.

    A document with fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    yield from sets_of_words(*hashed_words(data, offsets), words)


def sets_of_words(hashes: np.ndarray, first: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """``shingle_sets`` of words that are hashed already."""
    rolled = _rolled(hashes, words)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            own = np.sort(rolled[a:b - words + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            yield own
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = mix(short * np.uint64(3) + hashes[k:k + 1])
            yield short
        else:
            yield np.empty(0, dtype=np.uint64)


def least_of_shingles(hashes: np.ndarray, first: np.ndarray, words: int,
                      values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sets of ``sets_of_words``, each with the least value of any word of each shingle.

    ``values`` has one value for each word, which depends on the word alone. The one shingle of a
    document with fewer words has 0.
    """
    rolled = _rolled(hashes, words)
    least = values[:len(rolled)]
    for k in range(1, words):
        least = np.minimum(least, values[k:k + len(rolled)])
    for own, a, b in zip(sets_of_words(hashes, first, words), first[:-1].tolist(), first[1:].tolist()):
        found, end = np.zeros(len(own), dtype=values.dtype), max(b - words + 1, a)
        found[np.searchsorted(own, rolled[a:end])] = least[a:end]
        yield own, found
