import random
from collections import defaultdict

import numpy as np
import pytest

from lossledger.llm.mixing import _knapsack, mix_sources


def corpus():
    """Made-up documents: one source with a third of all, a tiny one, one without words, a null one."""
    draw = random.Random(3)
    source = lambda i: "big" if i % 3 == 0 else draw.choice(["a", "b", "é", None, "z"])
    rows = [(i, " ".join(["w"] * draw.choice([0, 3, 40, draw.randint(1, 300)])), source(i)) for i in range(900)]
    return rows + [(1000, "one two", "tiny"), (1001, None, "nothing"), (1002, " \n", "nothing"), (1003, None, "a")]


def test_sources_reach_their_targets(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mix_sources(docs.repartition(5)).collect()}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for key, text, source in rows:
        r = got[key]
        assert r["size"] == len((text or "").split()) and r.taken == r["size"] * r.times and 0 <= r.times <= 3
        size[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
    assert len(got) == len(rows)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    names = sorted((s for s in size if s is not None)) + [None]
    share = {s: target[s] / [1, 2, 3][i % 3] for i, s in enumerate(names)}
    free = [s for s in names if target[s] < 3 * size[s] - 1e-6]
    assert all(share[s] == pytest.approx(share[free[0]]) for s in free)
    assert all(target[s] <= 3 * size[s] + 1e-6 and share[s] <= share[free[0]] + 1e-6 for s in names)
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert sorted(got.values()) == sorted(mix_sources(docs.repartition(2)).collect())


def test_knapsack_fills_any_budget_that_can_be_filled():
    draw = random.Random(1)
    for _ in range(200):
        size = np.array(sorted(draw.sample(range(1, 15), 3)))
        docs = np.array([draw.randint(0, 4) for _ in size])
        sums = {int(a * size[0] + b * size[1] + c * size[2]) for a in range(docs[0] + 1) for b in range(docs[1] + 1) for c in range(docs[2] + 1)}
        budget = draw.randint(0, 60)
        taken = _knapsack(size, docs, budget)
        assert (taken <= docs).all() and int((taken * size).sum()) == max(s for s in sums if s <= budget)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 1, 2)], "doc_id long, text string, source string, size int, target int")
    assert mix_sources(docs.limit(0)).collect() == []
    assert [tuple(r) for r in mix_sources(docs).collect()] == [(1, 2, 2, 2.0, 1, 2)]
