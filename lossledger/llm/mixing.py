"""Mixes document sources to target weights, to the word where lengths allow it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.numbering import number_rows
from lossledger.llm.storage import Workspace
from lossledger.llm.words import SPACED, find_words, slices


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", draw_by: str | None = None) -> DataFrame:
    """How often each document enters a mix of as many words as the corpus has.

    Sources in code point order, null last, get `weights` in turn.  A source's target is its
    weighted part of all words, at most `most` times its own; what exceeds that is shared
    among the others by weight.  All documents enter as often as their source's target
    covers it whole.  The budget that remains is filled from the number of documents of each
    exact length: an even part of every length first, then a knapsack over the lengths for
    the last words.  Which documents of a length enter depends on `seed` and their id alone,
    or on the field `draw_by` of an id that is a struct.

    Returns one row per row of `docs`: `id_col`, size (words between white space; null has
    none), source_size, target, times (0 up to `most`) and taken = size * times.  A source
    without words has target 0.  Documents without words enter once if their source does.
    """
    space = Workspace(docs.sparkSession, "mixing")
    kind = docs.schema[id_col].dataType.simpleString()
    sized = space.keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
                       .mapInArrow(_sizes, f"id {kind}, source string, size long"), "sized")
    lengths = space.keep(sized.groupBy("source", "size").agg(F.count("*").alias("docs")), "lengths")
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("docs")).toPandas()
    targets = docs.sparkSession.createDataFrame(_targets(sources, weights, most), "source string, source_size long, target double")
    chosen = (lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).select(lengths["source"], "size", "docs", "source_size", "target")
              .groupBy("source").applyInPandas(lambda lengths: _fit(lengths, most), "source string, size long, source_size long, target double, whole long, extra long"))
    chosen = space.keep(chosen, "chosen").select(F.col("source").alias("of"), F.col("size").alias("length"), "source_size", "target", "whole", "extra")
    ranked = number_rows(sized.withColumn("draw", draw_order(f"id.{draw_by}" if draw_by else "id", seed)), ["source", "size"], "draw", "rank", int(sources["docs"].sum()))
    times = F.col("whole") + (F.col("rank") < F.col("extra")).cast("long")
    return (ranked.join(chosen, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", times.alias("times"), (F.col("size") * times).alias("taken")))


def draw_order(value: Column | str, seed: int = 17) -> Column:
    """Among documents of one source and length, those with the smallest of these numbers enter first."""
    return F.xxhash64(value, F.lit(seed))


def word_count(text: Column | str) -> Column:
    """A document's size as the mix counts it."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        counts = [find_words(texts.slice(low, high - low), SPACED).counts for low, high in slices(texts)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("source"), pa.array(np.concatenate(counts) if counts else [], pa.int64())],
                                         ["id", "source", "size"])


def _targets(sources: pd.DataFrame, weights: tuple[float, ...], most: int) -> pd.DataFrame:
    """Targets by weight; sources that would exceed their limit get it, the others share the rest."""
    named = sources.assign(missing=sources["source"].isna()).sort_values(["missing", "source"], ignore_index=True)
    weight, size = np.resize(np.asarray(weights, dtype=float), len(named)), named["source_size"].to_numpy(dtype=float)
    target, full = np.zeros(len(named)), size == 0
    while not full.all():
        rest = size.sum() - most * size[full].sum()
        target = np.where(full, most * size, rest * weight / weight[~full].sum())
        above = ~full & (target > most * size)
        if not above.any():
            break
        full |= above
    return pd.DataFrame({"source": named["source"].astype(object).where(~named["missing"], None), "source_size": named["source_size"].astype("int64"), "target": target})


def _fit(lengths: pd.DataFrame, most: int) -> pd.DataFrame:
    """For one source, how often all documents enter and how many of each length once more."""
    lengths = lengths.sort_values("size", ignore_index=True)
    size, docs = lengths["size"].to_numpy(), lengths["docs"].to_numpy()
    total, target = int(lengths["source_size"][0]), float(lengths["target"][0])
    whole = min(most, int(target // total)) if total else 0
    budget = round(target) - whole * total
    extra = np.zeros(len(size), dtype=np.int64)
    if total and budget > 0 and whole < most:
        extra = (docs * (budget / total)).astype(np.int64)
        left = budget - int((extra * size).sum())
        # Longest first, until what remains is small enough for an exact search.
        longest = int(size[-1])
        for k in range(len(size) - 1, -1, -1):
            if size[k] and left > 2 * longest:
                more = min(int(docs[k] - extra[k]), (left - longest) // int(size[k]))
                extra[k] += more
                left -= more * int(size[k])
        extra += _knapsack(size, docs - extra, left)
        extra[size == 0] = docs[size == 0] if not whole else 0
    return lengths.drop(columns="docs").assign(whole=whole, extra=extra)


def _knapsack(size: np.ndarray, docs: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length fill the budget best without exceeding it.

    Bit s of `reached` tells that some choice has s words; by[s] is the bundle that reached it first.
    """
    taken, budget = np.zeros(len(size), dtype=np.int64), max(0, int(budget))
    reached, by, bundles = 1, np.full(budget + 1, -1, dtype=np.int64), []
    limit = (1 << budget + 1) - 1
    for k in range(len(size)):
        left, many = min(int(docs[k]), budget // int(size[k]) if size[k] else 0), 1
        while left > 0 and not reached >> budget & 1:
            many = min(many, left)
            new = (reached << many * int(size[k])) & limit & ~reached
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
                by[np.flatnonzero(bits)] = len(bundles)
                reached |= new
            bundles.append((k, many))
            left, many = left - many, many * 2
    at = reached.bit_length() - 1
    while at > 0:
        k, many = bundles[by[at]]
        taken[k] += many
        at -= many * int(size[k])
    return taken
