import random

import numpy as np
import pyarrow as pa
import pytest

from lossledger.llm import ngram_join
from lossledger.llm.ngram_join import ngram_jaccard_groups

SPACE = " \t\n\v\f\r"


def words_of(text):
    out, word = [], ""
    for c in text or "":
        if c in SPACE:
            out, word = (out + [word] if word else out), ""
        else:
            word += chr(ord(c) + 32) if "A" <= c <= "Z" else c
    return out + [word] if word else out


def expected(rows):
    sets = []
    for _, text in rows:
        words = words_of(text)
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(key, least.get(root(i), key))
    return sorted((key, len(sets[i]), least[root(i)]) for i, (key, _) in enumerate(rows))


def corpus(seed):
    """Made-up texts: chains of edited copies, texts around one shared passage, odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 4)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "One", "one two", "A b C d", "a b c d", "a b c d e", "x" * 5000, "  no break", "\x00 nul word"]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(4, 150))]
        for _ in range(draw.randint(1, 9)):
            texts.append(" ".join(base))
            if draw.random() < 0.7:
                base = list(base)
                base[draw.randrange(len(base))] = word()
                texts.append(draw.choice([" ", "\n", "  "]).join(base).upper())
    texts += [" ".join(passage + [word() for _ in range(draw.randint(0, 25))]) for _ in range(40)]
    texts += [" ".join([word() for _ in range(200)] + passage) for _ in range(20)]
    draw.shuffle(texts)
    return [(3 * i + 7, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r)[:3] for r in ngram_jaccard_groups(docs).collect())
    assert got == expected(rows)


@pytest.mark.parametrize("block", [512, 3])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rows = corpus(3) + [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")]
    sets = []
    for _, text in rows:
        words = words_of(text)
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    near = lambda i, j: i != j and None not in (rows[i][0], rows[j][0]) and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    want = [(key, sum(bool(near(i, j)) for j in range(len(rows)))) for i, (key, _) in enumerate(rows)]
    got = ngram_jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), count_links=True).collect()
    assert sorted(((r.doc_id, r.n_links) for r in got), key=str) == sorted(want, key=str)


def test_texts_that_share_only_a_passage_do_not_move(spark, monkeypatch):
    """Made-up texts with one passage in common meet, but only those of near copies are sent to be compared."""
    draw, kept, keep = random.Random(5), {}, ngram_join.Workspace.keep

    def noted(self, table, name):
        kept[name] = keep(self, table, name)
        return kept[name]

    monkeypatch.setattr(ngram_join.Workspace, "keep", noted)
    words = lambda count: " ".join(str(draw.randrange(10**9)) for _ in range(count))
    passage, copied = words(12), words(300)
    texts = [f"{passage} {words(200)}" for _ in range(30)] + [copied, f"{copied} {words(3)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in ngram_jaccard_groups(docs).collect()}
    assert groups == {i: min(i, 30) for i in range(32)}
    assert {r.id for name in ("first-visits", "across-visits") for r in kept[name].collect()} == {30, 31}


def test_sketches_rule_out_no_similar_pair():
    draw = np.random.default_rng(6)
    rows = []
    for _ in range(400):
        grams = draw.integers(0, 2**64, draw.integers(1, 700), dtype=np.uint64)
        low, high = sorted(draw.integers(0, len(grams) + 1, 2))
        a, b = grams[: max(high, 1)], grams[min(low // 4, len(grams) - 1):]
        rows.append((len(rows), len(np.intersect1d(a, b)), len(a), len(b), ngram_join._sketch(a), ngram_join._sketch(b)))
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["a", "b", "a_size", "b_size", "a_sketch", "b_sketch"])
    left = {a for found in ngram_join._within_reach([batch], 75) for a in found.column("a").to_pylist()}
    similar = {row for row, both, a, b, *_ in rows if 100 * both >= 75 * (a + b - both)}
    assert similar and similar <= left and len(left) < len(rows)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(1, "a b c d e f", 5), (1, "a b c d e f", 5), (2, "A b c d e f", 6), (None, "a b c d e f", 7), (3, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted(map(tuple, ngram_jaccard_groups(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None), (3, 0, 3)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_jaccard_groups(docs).collect() == []
