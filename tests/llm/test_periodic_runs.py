import random

import numpy as np
import pytest

from lossledger.llm.periodic_runs import find_runs, periodic_runs


def runs_by_comparison(words, least=12):
    """Every run, by comparing all words with all later ones."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end - at + period >= least:
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((s, p, length) for (s, length), p in found.items())


def _loops(rng, size):
    """Made-up word numbers that repeat at several scales."""
    words = []
    while len(words) < size:
        part = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 17, 40, 90]))]
        words += (part * rng.choice([1, 2, 2, 3, 20]))[: rng.randrange(1, 400)]
        if words and rng.random() < 0.5:
            words += words[-rng.randrange(1, len(words) + 1) :]
    return words[:size]


def _special():
    steps = ["a", "ab"]
    while len(steps[-1]) < 500:
        steps.append(steps[-1] + steps[-2])
    yield steps[-1]
    thue = "a"
    while len(thue) < 512:
        thue += thue.translate(str.maketrans("ab", "ba"))
    yield thue + thue
    yield "ab" * 90 + "a" + "ab" * 90
    yield "aab" * 60 + "ab" + "aab" * 60 + "a"
    yield "a" * 300 + "b" + "a" * 300
    yield "a" * 500
    yield ("a" * 60 + "b") * 7
    yield ""
    yield "a"


def test_all_runs_of_texts_built_to_repeat():
    rng = random.Random(5)
    texts = [[ord(c) for c in text] for text in _special()] + [_loops(rng, rng.randrange(1, 900)) for _ in range(150)]
    for words in texts:
        start, length, period = find_runs(np.array(words, dtype=np.int64), 12, len(words))
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == runs_by_comparison(words)


@pytest.mark.parametrize("least", [4, 40])
def test_least_length(least):
    rng = random.Random(least)
    for _ in range(20):
        words = _loops(rng, 300)
        start, length, period = find_runs(np.array(words, dtype=np.int64), least, len(words))
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == runs_by_comparison(words, least)


def test_documents(spark):
    """Made-up documents: loops, blanks, null, a repeated id, a missing one and columns of the same names as results."""
    loop = "so it goes on and on " * 4
    clean = " ".join(f"w{k}" for k in range(40))
    rows = [(1, f"Begin\t{loop}\nend", "x"), (2, None, "x"), (3, " \n\x0b ", "x"), (3, clean, None), (None, "ha " * 12, "x"),
            (5, "ha " * 11, "x"), (6, "Ha ha " * 5, "x"), (7, loop, "x"), (8, "é\u00a0é " * 12, "x"), (9, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, 26, [(1, 24, 6)], "Begin so it goes on and on end"), (2, 0, [], ""), (3, 0, [], ""), (3, 40, [], clean),
        (None, 12, [(0, 12, 1)], "ha"), (5, 11, [], " ".join(["ha"] * 11)), (6, 10, [], " ".join(["Ha ha"] * 5)),
        (7, 24, [(0, 24, 6)], "so it goes on and on"), (8, 12, [(0, 12, 1)], "é\u00a0é"), (9, 0, [], "")], key=str)
    assert periodic_runs(docs.limit(0)).collect() == []
