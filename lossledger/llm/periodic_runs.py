"""Stretches of words that repeat with a period, such as a sentence stuck in a loop.

A run is a stretch of consecutive words in which words one period apart are equal, at least
two periods long, and which no neighbouring word extends.  Short periods are found by
comparing each word with the one a period later.  Longer ones come from minimizers: the
smallest hash of a window of word n-grams is found again one period further on, so equal
minimizers about that far apart name the period, and the run is extended from them.
Windows and n-grams double from scale to scale, so every period has a scale that fits it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lossledger.llm.words import mix, slices

#: Words of the smallest n-gram that serves as a seed; periods below twice that are compared directly.
SEED_WORDS = 16
#: Runs are extended by n-grams of up to two to this power at a time.
LARGEST_STEP = 8

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))
_NONE = np.uint64(2**64 - 1)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 12) -> DataFrame:
    """`id_col`, `n_words`, `runs` (by start, then period) and `collapsed` for every row.

    Words are separated by ASCII white space and compared exactly.  `runs` holds all runs of
    at least `least_words` words and two periods; `collapsed` is the text with each run cut to
    its first period, words joined by one space.  A text that is null, empty or blank has no
    words, no runs and an empty `collapsed`.  Rows with repeated or missing ids each get a row
    of their own, and other columns are ignored.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                counts, runs, collapsed = _search_texts(part.column(1), least_words)
                yield pa.RecordBatch.from_arrays([part.column(0), counts, runs, collapsed], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(search, schema)


def _search_texts(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and collapsed texts.  The texts are searched as one sequence of word numbers."""
    words = [(text or "").encode().split() for text in texts.to_pylist()]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    first = np.concatenate(([0], np.cumsum(counts + 1)))
    # A number of its own ends each text, so no run goes beyond it.
    numbers = -np.arange(1, first[-1] + 1)
    flat = pa.array([w for text in words for w in text], pa.large_binary()).dictionary_encode().indices.to_numpy()
    numbers[np.arange(len(flat)) + np.repeat(np.arange(len(counts)), counts)] = flat
    start, length, period = find_runs(numbers, least, int(counts.max(initial=0)))

    change = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change) == 0
    text_of = np.searchsorted(first, start, side="right") - 1
    repeats = set(text_of.tolist())
    collapsed = [b" ".join(compress(w, kept[first[i] : first[i] + len(w)].tolist()) if i in repeats else w).decode()
                 for i, w in enumerate(words)]
    bounds = np.searchsorted(text_of, np.arange(len(words) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(start - first[text_of]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds), found), pa.array(collapsed, pa.string())


def find_runs(numbers: np.ndarray, least: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence, by start and period.

    `longest` bounds the length of a run.  The work grows with the length of the sequence times
    its logarithm, plus the number of runs.
    """
    runs = np.zeros((0, 3), dtype=np.int64)
    for period in range(1, min(2 * SEED_WORDS - 1, longest // 2) + 1):
        runs = np.concatenate((runs, _equal_stretches(numbers, period, min(least, SEED_WORDS))))
    runs = _smallest_periods(runs)
    grams = [mix(numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    while len(grams) <= LARGEST_STEP and 2 ** len(grams) < longest:
        grams.append(_doubled(grams[-1], 2 ** (len(grams) - 1)))
    size = SEED_WORDS
    while 4 * size <= longest:
        power = size.bit_length() - 1
        hashes = grams[power] if power < len(grams) else _doubled(hashes, size // 2)
        left, lag = _minimizer_pairs(hashes, size, runs)
        more_left, more_lag = _neighbour_pairs(numbers, size, runs)
        found = _extend(grams, np.concatenate((left, more_left)), np.concatenate((lag, more_lag)))
        runs = _smallest_periods(np.concatenate((runs, found)))
        size *= 2
    runs = runs[runs[:, 1] >= least]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


def _equal_stretches(numbers: np.ndarray, period: int, least: int) -> np.ndarray:
    """Runs of one period: stretches in which each word equals the one a period later."""
    same = np.zeros(len(numbers) - period + 2, dtype=np.int8)
    same[1:-1] = numbers[period:] == numbers[:-period]
    edges = np.flatnonzero(np.diff(same))
    start, length = edges[::2], edges[1::2] - edges[::2] + period
    long = length >= max(least, 2 * period)
    return np.column_stack((start[long], length[long], np.full(long.sum(), period)))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """A run also repeats with multiples of its period, over the same words; only the smallest counts."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of n-grams of twice the size."""
    return mix(hashes[:-size] * np.uint64(0xD6E8FEB86659FD93) + hashes[size:])


def _minimizer_pairs(hashes: np.ndarray, size: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and distance of equal minimizers that are 2 to 4 times `size` words apart.

    N-grams that repeat within themselves are left out: their runs are known.  The others recur
    after more than half their size at the earliest, so each has only a few partners.
    """
    inner = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] >= size)]
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, inner[:, 0], 1)
    np.add.at(change, inner[:, 0] + inner[:, 1] - size + 1, -1)
    hashes = np.where(np.cumsum(change[:-1]) > 0, _NONE, hashes)

    window = size + 1
    least = _sliding(np.minimum, hashes, window)
    beyond = np.zeros(window - 1, dtype=np.uint64)
    largest = _sliding(np.maximum, np.concatenate((beyond, least, beyond)), window)
    place = np.flatnonzero((hashes == largest) & (hashes != _NONE))
    place = place[np.argsort(hashes[place], kind="stable")]
    value, left, lag, step = hashes[place], [], [], 1
    while step < len(place):
        apart = place[step:] - place[:-step]
        near = (value[step:] == value[:-step]) & (apart < 4 * size)
        if not near.any():
            break
        near &= apart >= 2 * size
        left.append(place[:-step][near])
        lag.append(apart[near])
        step += 1
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *lag])


def _sliding(choose: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Minimum or maximum of each window of the values."""
    span = 1
    while 2 * span <= window:
        values, span = choose(values[:-span], values[span:]), 2 * span
    rest = window - span
    return choose(values[:-rest], values[rest:]) if rest else values


def _neighbour_pairs(numbers: np.ndarray, size: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds for runs in which all n-grams repeat within themselves.

    Such a run is one run of a short period followed at once by another with the same words,
    out of step ("a b a b a" and then "a b a b a" again).  The shift between the two gives all
    distances at which they match.
    """
    parts = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] >= 2 * size)]
    parts = parts[np.lexsort((parts[:, 0], parts[:, 2]))]
    touch = (parts[1:, 2] == parts[:-1, 2]) & (parts[1:, 0] <= parts[:-1, 0] + parts[:-1, 1])
    left, lag = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for k in np.flatnonzero(touch):
        (start, length, period), (next_start, next_length, _) = parts[k], parts[k + 1]
        end, next_end = start + length, next_start + next_length
        shift = _find(numbers[next_start : next_start + 2 * period - 1], numbers[end - period : end])
        if shift is None:
            continue
        base = next_start + shift - (end - period)
        lags = np.arange(2 * size + (base - 2 * size) % period, 4 * size, period)
        low = np.maximum(start, next_start - lags)
        fits = np.minimum(end, next_end - lags) - low >= lags
        left.append(low[fits])
        lag.append(lags[fits])
    return np.concatenate(left), np.concatenate(lag)


def _find(values: np.ndarray, part: np.ndarray) -> int | None:
    """The first place at which `part` stands in `values`."""
    held, wanted, width = values.tobytes(), part.tobytes(), values.itemsize
    at = held.find(wanted)
    while at > 0 and at % width:
        at = held.find(wanted, at + 1)
    return None if at < 0 else at // width


def _extend(grams: list[np.ndarray], left: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """The runs around seeds: words `left` and `left + lag` start an equal n-gram."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    order = np.lexsort((left, lag))
    left, lag = left[order], lag[order]
    while len(left):
        lags, first, which = np.unique(lag, return_index=True, return_inverse=True)
        seeds = left[first]
        start = seeds - _matching(grams, seeds, lags, forward=False)
        end = seeds + _matching(grams, seeds, lags, forward=True)
        long = end - start >= lags
        found.append(np.column_stack((start, end - start + lags, lags))[long])
        beyond = left >= end[which]
        left, lag = left[beyond], lag[beyond]
    return np.concatenate(found)


def _matching(grams: list[np.ndarray], place: np.ndarray, lag: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from `place` on, or just before it, equal those `lag` words later."""
    count = np.zeros(len(place), dtype=np.int64)
    for power in range(len(grams) - 1, -1, -1):
        size, hashes, live = 2**power, grams[power], np.arange(len(place))
        while len(live):
            at = place[live] + count[live] if forward else place[live] - count[live] - size
            other = at + lag[live]
            inside = (at >= 0) & (other < len(hashes))
            live, at, other = live[inside], at[inside], other[inside]
            live = live[hashes[at] == hashes[other]]
            count[live] += size
            if power < len(grams) - 1:
                break
    return count
