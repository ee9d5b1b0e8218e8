"""Words and word n-grams of many texts at once, as numpy arrays.

The texts of an Arrow column lie end to end in one buffer of UTF-8 bytes.  Every
word definition used here is a set of byte values (all bytes of a non-ASCII
character belong to words), so words, their hashes and the hashes of word n-grams
come from a few vector operations over that buffer instead of a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words when words are split at white space (\x20, \x09-\x0D).
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of alphanumeric words in lower-cased text: digits, a-z and all non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

#: Lower-cases A-Z and nothing else.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_ORDER_WEIGHT = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RADIX = 0x9E3779B97F4A7C15
_UNRADIX = pow(_RADIX, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}

#: Texts are handled in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 19


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64; short tables are kept for the next slice."""
    if (kept := _POWERS.get(base)) is not None and len(kept) >= count:
        return kept[:count]
    steps = np.full(max(count, SLICE_BYTES), base, dtype=np.uint64)
    steps[0] = 1
    table = np.multiply.accumulate(steps)
    if count <= 2 * SLICE_BYTES:
        _POWERS[base] = table
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts; text i has the words first[i] up to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One hash per word, blind to the case of A-Z."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _powers(_RADIX, len(self.data)), out=total[1:])
        return mix((total[self.end] - total[self.start]) * _powers(_UNRADIX, len(self.data))[self.start])


def find_words(texts: pa.Array, inside: np.ndarray) -> Words:
    """The words of each text: longest runs of bytes for which `inside` holds.  Null has none."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    start = np.flatnonzero(word[1:] & (cut | ~word[:-1]))
    end = np.flatnonzero(word[:-1] & (cut | ~word[1:]))
    return Words(data, start, end, np.searchsorted(start, bounds))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about SLICE_BYTES together, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, low = np.cumsum(sizes), 0
    while low < len(sizes):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield low, high
        low = high
    return_memory()


def return_memory() -> None:
    """Workers live on between tasks, and Arrow keeps what it has freed; this gives it back to the system."""
    pa.default_memory_pool().release_unused()


def cut(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, so that results are handed on early."""
    for batch in batches:
        for low, high in slices(batch.column(text_col)):
            yield batch.slice(low, high - low)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) > 1 else values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words that start at each word; the caller drops those that leave their text."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _ORDER_WEIGHT[k]
    return mix(total + np.uint64(size))


def text_ngrams(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the hashes of its word n-grams in order; a text of fewer words is one n-gram."""
    hashes = words.hashes()
    grams = ngram_hashes(hashes, size)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= size:
            yield grams[low : high - size + 1]
        elif high > low:
            yield ngram_hashes(hashes[low:high], high - low)
        else:
            yield grams[:0]
