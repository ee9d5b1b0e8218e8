import numpy as np
import pytest

from lossledger.llm import embedding_dedup
from lossledger.llm.embedding_dedup import linked_pairs, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, threshold=0.93):
    ok = [v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, label in rows]
    group, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if ok[i] and ok[j] and la == lb and len(a) == len(b):
                x, y = np.float32(a).astype(float), np.float32(b).astype(float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[i] += 1
                    links[j] += 1
                    group[root(i)] = root(j)
    least = {}
    for i, (key, _, _) in enumerate(rows):
        least[root(i)] = min(key, least.get(root(i), key))
    return sorted((key, links[i], least[root(i)]) for i, (key, _, _) in enumerate(rows))


@pytest.mark.parametrize("tile", [7, 2048])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    draw = np.random.default_rng(2)
    rows, base = [], draw.normal(size=8)
    for i in range(150):
        base = base + draw.normal(size=8) * draw.choice([0, 0.1, 0.3, 3], p=[0.2, 0.4, 0.3, 0.1])
        rows.append((i + 5, np.float32(base * draw.choice([1, 1e-20, 1e15])).tolist(), int(draw.choice([0, 0, 1]))))
    rows += [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, [None] + [1.0] * 7, 0), (404, rows[0][1], None),
             (405, [], 0), (406, [1.0], 0), (407, [2.0], 0), (408, [float("inf")] + [0.0] * 7, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert sorted(map(tuple, near_duplicate_vectors(vectors).collect())) == expected(rows)


def test_bounds_never_decide_a_pair_wrongly():
    draw = np.random.default_rng(1)
    left = draw.normal(size=(300, 64))
    right = np.concatenate([left[:200] + draw.normal(size=(200, 64)) * 0.4, draw.normal(size=(50, 64))])
    left, right = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    truth = left @ right.T
    assert (linked_pairs(left, right, 0.93) == (truth >= 0.93)).all()


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
