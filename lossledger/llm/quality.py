"""A quality classifier that looks at every passage of a document.

Only whole documents are labelled, while what makes one bad may fill a part of it.  So each
passage is encoded by itself, gated attention learns which passages matter, and the
weighted sum of their encodings is classified (attention-based multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.storage import Workspace
from lossledger.llm.words import SPACED, find_words, slices

#: Bytes of a passage; the last one of a text may be shorter.
PASSAGE = 512

#: Kinds of characters whose neighbourhoods describe a passage; all others are kind 0.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "*", "#$%&", "-_=+~", "\"'`", "()[]{}<>", ":;/\\@")
_KIND = np.zeros(256, dtype=np.int64)
for _number, _characters in enumerate(KINDS, 1):
    _KIND[list(_characters.encode())] = _number
_KIND[128:] = 1  # letters beyond ASCII
#: A passage is described by counts of neighbouring kinds, then of words that repeat the one before.
WIDTH = (len(KINDS) + 1) ** 2 + 1


@dataclass
class Weights:
    """encode: passages to hidden values; look and gate: attention; judge: the document."""

    encode: np.ndarray
    look: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    judge: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.encode, self.look, self.gate, self.weigh, self.judge]


def quality_scores(docs: DataFrame, labelled: DataFrame, sample: int = 8000, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", seed: int = 7, columns: list[str] | None = None, score_col: str = "score") -> DataFrame:
    """Scores every document between 0 and 1; higher means that label 1 is likelier.

    `labelled` has ids of `docs` and labels 0 or 1.  The model is fitted on at most `sample`
    of them, chosen by a hash of the id; ids and labels are never inputs of a score.  All
    passages of a text are read, whatever its length.

    Returns one row per row of `docs`: `columns` (`id_col` alone if not given) and `score_col`.  Null and empty texts are scored as
    one empty passage.  Without labels of both kinds every score is the share of label 1, or
    0.5 without any labels.
    """
    space = Workspace(docs.sparkSession, "quality")
    texts = docs.select(F.struct(*(columns or [id_col])).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = (labelled.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = texts.join(space.keep(chosen, "chosen"), "id").select("id", "label", "text").mapInArrow(_described, f"id {kind}, label int, passages binary")
    rows = rows.orderBy("id", "passages").toArrow()
    bags = [np.frombuffer(x.as_buffer(), dtype=np.uint16).reshape(-1, WIDTH) for x in rows.column("passages")]
    model = docs.sparkSession.sparkContext.broadcast(fit(bags, rows.column("label").to_numpy(), seed))
    # A text that is returned with its score is not sent a second time to be scored.
    returned = text_col in (columns or [])
    rows = texts.select("row") if returned else texts.select("row", "text")
    scored = rows.mapInArrow(partial(_scored, model=model, text_col=text_col if returned else None), rows.select("row").schema.add("score", "double"))
    return scored.select("row.*", scored["score"].alias(score_col))


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts that describe every passage, and the number of each text's first passage."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    sizes = np.diff(bounds)
    held = np.maximum(1, -(-sizes // PASSAGE))
    first = np.concatenate(([0], np.cumsum(held)))
    if not sizes.sum():
        return np.zeros((first[-1], WIDTH), dtype=np.uint16), first
    kinds = _KIND[np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]]
    pairs = kinds[:-1] * (len(KINDS) + 1) + kinds[1:]
    place = np.arange(len(kinds)) - np.repeat(bounds[:-1] - bounds[0], sizes)
    passage = np.repeat(first[:-1], sizes) + place // PASSAGE
    same = passage[:-1] == passage[1:]
    words = find_words(texts, SPACED)
    hashes = words.hashes()
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    again = again[~np.isin(again, words.first)]
    cells = np.concatenate([passage[:-1][same] * WIDTH + pairs[same], passage[words.start[again]] * WIDTH + WIDTH - 1])
    return np.bincount(cells, minlength=int(first[-1]) * WIDTH).astype(np.uint16).reshape(-1, WIDTH), first


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = []
        for low, high in slices(batch.column("text")):
            counts, first = passages(batch.column("text").slice(low, high - low))
            bags += [counts[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(bags, pa.binary())], ["id", "label", "passages"])


def _scored(batches: Iterator[pa.RecordBatch], model, text_col: str | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row")
        texts = batch.column("text") if text_col is None else pc.struct_field(rows, text_col)
        for low, high in slices(texts):
            scores = score(model.value, *passages(texts.slice(low, high - low)))
            yield pa.RecordBatch.from_arrays([rows.slice(low, high - low), pa.array(scores, pa.float64())], ["row", "score"])


def _inputs(counts: np.ndarray) -> np.ndarray:
    """Roots of the shares of each count, and a constant."""
    shares = np.sqrt(counts / np.maximum(1, counts[:, :-1].sum(axis=1, keepdims=True)), dtype=np.float32)
    return np.concatenate([shares, np.ones((len(counts), 1), dtype=np.float32)], axis=1)


def _forward(model: Weights, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    hidden = np.tanh(inputs @ model.encode)
    look, gate = np.tanh(hidden @ model.look), 1 / (1 + np.exp(-(hidden @ model.gate)))
    raw = (look * gate) @ model.weigh
    held = np.diff(first)
    power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), held))
    share = power / np.repeat(np.add.reduceat(power, first[:-1]), held)
    whole = np.add.reduceat(hidden * share[:, None], first[:-1], axis=0)
    return hidden, look, gate, share, whole, 1 / (1 + np.exp(-(whole @ model.judge[:-1] + model.judge[-1])))


def score(model: Weights | float, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    if isinstance(model, float):
        return np.full(len(first) - 1, model)
    return _forward(model, _inputs(counts), first)[-1].astype(np.float64)


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int, hidden: int = 32, attention: int = 16, passes: int = 30, step: float = 0.004) -> Weights | float:
    """Fits all weights together by Adam on small batches of documents."""
    if len(set(labels.tolist())) < 2:
        return float(labels[0]) if len(labels) else 0.5
    draw = np.random.default_rng(seed)
    start = lambda *shape: draw.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)
    model = Weights(start(WIDTH + 1, hidden), start(hidden, attention), start(hidden, attention), start(attention), np.append(start(hidden), np.float32(0)))
    slope, square, turn = [np.zeros_like(x) for x in model.parts()], [np.zeros_like(x) for x in model.parts()], 0
    for n in range(passes):
        order = draw.permutation(len(bags))
        for batch in np.array_split(order, -(-len(order) // 64)):
            first = np.concatenate(([0], np.cumsum([len(bags[k]) for k in batch])))
            gradients = _gradients(model, _inputs(np.concatenate([bags[k] for k in batch])), first, labels[batch])
            turn += 1
            for part, gradient, a, b in zip(model.parts(), gradients, slope, square):
                a += 0.1 * (gradient - a)
                b += 0.001 * (gradient**2 - b)
                part -= step * (1 - n / passes) * (a / (1 - 0.9**turn)) / (np.sqrt(b / (1 - 0.999**turn)) + 1e-8) + 1e-5 * part
    return model


def _gradients(model: Weights, inputs: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean logistic loss by each weight."""
    hidden, look, gate, share, whole, guess = _forward(model, inputs, first)
    held, off = np.diff(first), (guess - labels).astype(np.float32) / len(labels)
    by_whole = np.repeat(off[:, None] * model.judge[:-1], held, axis=0)
    by_share = (by_whole * hidden).sum(axis=1)
    by_raw = share * (by_share - np.repeat(np.add.reduceat(by_share * share, first[:-1]), held))
    by_look = by_raw[:, None] * model.weigh * gate * (1 - look**2)
    by_gate = by_raw[:, None] * model.weigh * look * gate * (1 - gate)
    by_hidden = by_whole * share[:, None] + by_look @ model.look.T + by_gate @ model.gate.T
    return [inputs.T @ (by_hidden * (1 - hidden**2)), hidden.T @ by_look, hidden.T @ by_gate, (look * gate).T @ by_raw, np.append(whole.T @ off, off.sum())]
