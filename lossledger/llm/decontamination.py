"""Finds benchmark passages in training documents by winnowed fingerprints.

Both sides hash every run of GRAM words and keep the smallest hash of each window of 13
words.  A shared window keeps the same hash on both sides, so joining the kept hashes
misses no shared passage of at least 13 words.  Each meeting is then extended word by word
in both directions, which gives the exact words that the two texts share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossledger.llm.storage import Workspace
from lossledger.llm.words import ALNUM, find_words, mix, ngram_hashes, slices

WINDOW = 13
GRAM = 5
REACH = WINDOW - GRAM
AROUND = 2 * REACH + GRAM
#: Slots of the filter that tells which hashes can occur in the benchmark; its size is fixed.
FILTER_BITS = 21
SHIFT = np.uint64(64 - FILTER_BITS)

ANCHORS = "array<struct<gram:long,at:long,around:binary>>"


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How many words of each document lie in passages shared with benchmark items.

    Words are runs of digits, letters a-z and non-ASCII characters after lower-casing A-Z.
    A document word counts as hit when it lies in 13 consecutive words of one item, or in
    the whole text of an item that has fewer words.

    Returns one row per row of `docs`: `id_col`, n_words, n_hit, n_items (items found) and
    items (their ids as sorted strings).  Null and empty texts have no words; items without
    words are never found.  Those without an id count for n_hit alone.  Repeated documents each get their own row,
    repeated items count once.  Other columns are ignored, whatever their names.
    """
    space = Workspace(docs.sparkSession, "decontamination")
    items = space.keep(benchmark.select(
        F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).mapInArrow(
        partial(_anchors, lengths=None, known=None), f"row long, id string, n_words long, anchors {ANCHORS}"), "items")
    wanted = items.select("id", "n_words", F.explode("anchors").alias("anchor")).select(
        F.col("anchor.gram").alias("gram"), F.col("anchor.around").alias("item_around"), F.col("id").alias("item"), "n_words").distinct()
    wanted = space.keep(wanted, "wanted")
    lengths = [r.n_words for r in items.where(f"n_words between 1 and {WINDOW - 1}").select("n_words").distinct().collect()]
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    slot = F.shiftrightunsigned("gram", int(SHIFT)).alias("slot")
    known[wanted.select(slot).distinct().toArrow().column("slot").to_numpy()] = True

    kind = docs.schema[id_col].dataType.simpleString()
    found = space.keep(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_anchors, lengths=sorted(lengths), known=docs.sparkSession.sparkContext.broadcast(known)),
        f"row long, id {kind}, n_words long, anchors {ANCHORS}"), "documents")
    meetings = found.select("row", F.explode("anchors").alias("anchor")).select(
        "row", F.col("anchor.gram").alias("gram"), F.col("anchor.at").alias("at"), F.col("anchor.around").alias("around")).join(wanted, "gram")
    spans = meetings.select("row", "at", "around", "item", "item_around", "n_words").mapInArrow(
        _extended, "row long, item string, low long, high long")
    spans = space.keep(spans, "spans")
    before = Window.partitionBy("row").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    hits = (spans.select("row", "low", "high").distinct()
            .withColumn("reached", F.greatest("low", F.coalesce(F.max("high").over(before), F.lit(0))))
            .groupBy("row").agg(F.sum(F.greatest(F.col("high") - F.col("reached"), F.lit(0))).alias("n_hit")))
    named = spans.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return found.select("row", "id", "n_words").join(hits.join(named, "row"), "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _anchors(batches: Iterator[pa.RecordBatch], lengths: list[int] | None, known) -> Iterator[pa.RecordBatch]:
    """Per text, the kept hashes that `known` lets pass and the words around them.

    With `lengths`, runs of so many words are hashed too, as shorter items are found whole.
    Without, the texts are the items themselves: the shorter ones give their only run.
    """
    row = TaskContext.get().partitionId() << 33
    passes = (lambda grams: known.value[(grams >> SHIFT).view(np.int64)]) if known else (lambda grams: np.ones(len(grams), dtype=bool))
    for batch in batches:
        texts = batch.column("text")
        for low, high in slices(texts):
            words = find_words(texts.slice(low, high - low), ALNUM)
            hashes = words.hashes()
            last = np.repeat(words.first[1:], words.counts)  # the end of each word's text
            ats, grams, around = _kept(hashes, words.first, last, passes)
            parts = [(ats, grams, np.ones(len(ats), dtype=bool))]
            for length in range(1, WINDOW) if lengths is None else lengths:
                runs = mix(ngram_hashes(hashes, length) ^ np.uint64(length))
                at = np.flatnonzero(passes(runs) & (np.arange(len(runs)) + length <= last[: len(runs)]))
                if lengths is None:
                    at = at[np.isin(at, words.first[:-1][words.counts == length])]
                parts.append((at, runs[at], np.zeros(len(at), dtype=bool)))
            ats, grams, wide = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(ats, kind="stable")
            context = np.full(len(ats), None, dtype=object)
            context[: len(around)] = [x.tobytes() for x in around]
            ats, grams, context = ats[order], grams[order], context[order]
            offsets = np.searchsorted(ats, words.first)
            inside = ats - np.repeat(words.first[:-1], np.diff(offsets))
            anchors = pa.StructArray.from_arrays([pa.array(grams.view(np.int64)), pa.array(inside), pa.array(context, pa.binary())], ["gram", "at", "around"])
            count = high - low
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + count)), batch.column("id").slice(low, count), pa.array(words.counts),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), anchors)], ["row", "id", "n_words", "anchors"])
            row += count


def _kept(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, passes: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the smallest hash of some window stands, that hash, and the word hashes around it."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, AROUND), np.uint64)
    grams = ngram_hashes(hashes, GRAM)
    least = _sliding(np.minimum, grams)
    least[np.arange(len(least)) + WINDOW > last[: len(least)]] = 0  # windows that leave their text
    edge = np.zeros(REACH, dtype=np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, least, edge]))
    at = np.flatnonzero((highest == grams) & passes(grams))
    padded = np.concatenate([edge, hashes, np.zeros(WINDOW, dtype=np.uint64)])
    around = sliding_window_view(padded, AROUND)[at].copy()
    places = at[:, None] + np.arange(-REACH, WINDOW)
    start = first[np.searchsorted(first, at, side="right") - 1]
    around[(places < start[:, None]) | (places >= last[at][:, None])] = 0
    return at, grams[at], around


def _sliding(pick: Callable, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of each REACH + 1 neighbours."""
    out = values[: len(values) - REACH].copy()
    for k in range(1, REACH + 1):
        pick(out, values[k : k + len(out)], out=out)
    return out


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that document and item share around each meeting, if they fill a window."""
    for batch in batches:
        at, size = batch.column("at").to_numpy(), batch.column("n_words").to_numpy()
        wide = batch.column("item_around").is_valid().to_numpy(zero_copy_only=False) & batch.column("around").is_valid().to_numpy(zero_copy_only=False)
        low, high = at.copy(), at + size
        if wide.any():
            read = lambda name: np.frombuffer(b"".join(batch.column(name).filter(pa.array(wide)).to_pylist()), dtype=np.uint64).reshape(-1, AROUND)
            document, item = read("around"), read("item_around")
            same = np.pad((document == item) & (document != 0), ((0, 0), (1, 1)))
            low[wide] -= np.argmin(same[:, REACH + 1 :: -1], axis=1) - 1
            high[wide] = at[wide] + np.argmin(same[:, REACH + 1 :], axis=1)
        ok = pa.array(np.where(wide, high - low >= WINDOW, size < WINDOW))
        yield pa.RecordBatch.from_arrays([x.filter(ok) for x in (batch.column("row"), batch.column("item"), pa.array(low), pa.array(high))], ["row", "item", "low", "high"])
