import random

import numpy as np
import pyarrow as pa

from lossledger.llm.quality import _forward, _gradients, _inputs, Weights, fit, passages, quality_scores


def made_up(count, seed):
    """Made-up texts; those of label 0 shout in one of their paragraphs."""
    draw = random.Random(seed)
    words = lambda n: " ".join("".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(n)) + "."
    rows = []
    for i in range(count):
        parts, good = [words(draw.randint(20, 200)) for _ in range(draw.randint(1, 6))], draw.random() < 0.6
        if not good:
            parts[draw.randrange(len(parts))] = words(60).upper().replace(" ", "!! ")
        rows.append((i, "\n".join(parts), int(good)))
    return rows


def test_one_bad_passage_is_found_in_held_out_documents(spark):
    rows = made_up(500, 1) + [(900, None, 1), (901, "", 1), (902, "x" * 40000, 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:300]], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= x <= 1 for x in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(label) for i, _, label in rows[300:500]]) > 0.93
    assert got == {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}


def test_missing_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 0.1), (2, None, 0.2)], "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert sorted(map(tuple, quality_scores(docs, none).collect())) == [(1, 0.5), (2, 0.5)]
    assert quality_scores(docs.limit(0), none).collect() == []


def test_passages_cover_whole_texts():
    counts, first = passages(pa.array(["a" * 1025, None, "", "b c b c c c"]))
    assert first.tolist() == [0, 3, 4, 5, 6]
    assert counts[:, :-1].sum(axis=1).tolist() == [511, 511, 0, 0, 0, 10]
    assert counts[:, -1].tolist() == [0, 0, 0, 0, 0, 2]


def test_gradients_equal_measured_slopes():
    draw = np.random.default_rng(0)
    counts, first = passages(pa.array([text for _, text, _ in made_up(5, 3)]))
    inputs, labels = _inputs(counts).astype(np.float64), np.array([0, 1, 0, 1, 1])
    model = Weights(*(draw.normal(size=s) * 0.3 for s in ((inputs.shape[1], 4), (4, 3), (4, 3), (3,), (5,))))
    loss = lambda: -np.mean(np.log(np.where(labels, p := _forward(model, inputs, first)[-1], 1 - p)))
    for part, gradient in zip(model.parts(), _gradients(model, inputs, first, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), part.shape)
        part[at] += 1e-5
        above = loss()
        part[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-4 * max(1, abs(gradient[at]))
        part[at] += 1e-5
    assert fit([counts[:1], counts[1:2]], np.array([1, 1]), 0) == 1.0
