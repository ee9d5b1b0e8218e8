import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lossledger.llm.merkle_manifest import folded, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The root, and the siblings of each leaf from the bottom up."""
    nodes, under, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for i, held in enumerate(under):
            for k in held:
                proofs[k] += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], proofs


def manifest(rows):
    """Every row's id, leaf, subroot, root and proof, one node at a time."""
    first = lambda v: (v is not None, v if v is not None else 0)
    lang = lambda r: (r[2] is not None, (r[2] or "").encode())
    rows = sorted(rows, key=lambda r: (lang(r), first(r[0]), leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=lang)]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return [(r[0], leaf(r), subroot, root, tuple(own + over))
            for g, (subroot, proofs), over in zip(groups, trees, above) for r, own in zip(g, proofs)]


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [255, 256, 257], [700, 1, 513, 5, 2]])
def test_proofs_match_a_tree_built_node_by_node(spark, sizes):
    rng = random.Random(1)
    names = [None, "é", "z", "aa", "a"]
    rows = [(rng.randrange(10**9), "s", lang, k, f"text {k}") for lang, n in zip(names, sizes) for k in range(n)]
    rng.shuffle(rows)
    check(spark, rows)


def check(spark, rows):
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA)).withColumn("back", folded("leaf", "siblings")).collect()
    assert all(r.back == r.root for r in found)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(s for pair in r.siblings for s in pair if s)) for r in found]
    assert sorted(got, key=str) == sorted(manifest(rows), key=str)


def test_missing_values_and_repeated_rows(spark):
    """Made-up rows: no ids, equal ids, equal rows, nulls, an empty and a very long text."""
    check(spark, [(None, None, None, None, None), (None, "s", "de", 1, ""), (3, "s", "de", 1, "x"), (3, "s", "de", 1, "x"),
                  (3, "s", "de", 2, "y"), (-4, "s", "", 2, "ü" * 100_000), (10, "1:s", "de", None, "-")])


def test_empty_table_and_kept_columns(spark):
    docs = spark.createDataFrame([(1, "s", "de", 1, "x"), (2, "s", "de", 1, "y")], SCHEMA)
    assert merkle_manifest(docs.limit(0)).collect() == []
    more = docs.withColumns({"tree": F.lit(7), "place": F.lit(8), "root": F.lit("mine"), "id": F.lit(9)})
    found = merkle_manifest(more, keep=["tree", "place", "id"]).collect()
    assert [(r.tree, r.place, r.id) for r in found] == [(7, 8, 9)] * 2 and found[0].root == manifest(docs.collect())[0][3]


def test_an_altered_row_does_not_lead_to_the_root(spark):
    rows = [(k, "s", "de", k, "x") for k in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("claimed", F.sha2(F.lit("another row"), 256))
    assert merkle_manifest(docs, keep=["claimed"]).where(folded("claimed", "siblings") == F.col("root")).count() == 0
