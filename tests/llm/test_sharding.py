import random
from collections import Counter, defaultdict

import numpy as np

from lossledger.llm import sharding
from lossledger.llm.sharding import balanced_shards, difference


def check(rows, got, shards):
    """Sizes, groups that stay together, slots without gaps; returns the bytes of each shard."""
    texts = {key: text or "" for key, text in rows}
    slots, places, load = defaultdict(list), defaultdict(set), Counter({k: 0 for k in range(shards)})
    assert len(got) == len(rows)
    for r in got:
        assert r["size"] == len(texts[r["doc_id"]].encode()) + 16
        slots[r["shard"]].append(r["slot"])
        places[texts[r["doc_id"]]].add(r["shard"])
        load[r["shard"]] += r["size"]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in places.values())
    return load


def test_shards_are_even_and_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_GROUPS", 100)
    draw = random.Random(5)
    texts = ["é" * draw.randint(1, 900) + str(i) for i in range(600)]
    rows = [(i, draw.choice(texts) if i % 3 else texts[i % 5]) for i in range(1500)] + [(5000, None), (5001, ""), (5002, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = balanced_shards(docs.repartition(7), shards=3).collect()
    load = check(rows, got, 3)
    assert max(load.values()) - min(load.values()) < 0.02 * max(load.values())
    assert sorted(got) == sorted(balanced_shards(docs.repartition(2), shards=3).collect())


def test_one_group_larger_than_a_shard_stays_whole(spark):
    rows = [(i, "same" * 50) for i in range(50)] + [(100 + i, f"t{i}") for i in range(20)]
    load = check(rows, balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect(), 4)
    others = sorted(load.values())[:3]
    assert others[-1] - others[0] <= 20


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", 9, 9)], "doc_id long, text string, size int, shard int")
    assert balanced_shards(docs.limit(0)).collect() == []
    assert balanced_shards(docs).count() == 1


def test_differencing_keeps_every_part():
    start = np.zeros((9, 2), dtype=np.int64)
    start[:, 0] = [8, 7, 6, 5, 4, 30, 1, 1, 1]
    side = difference(start)[:, 0]
    assert abs(int((start[:, 0] * np.where(side, 1, -1)).sum())) in (1, 3)
