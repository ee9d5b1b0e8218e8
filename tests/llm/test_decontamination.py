import random
import re

import pytest

from lossledger.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    out = []
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            wanted = words_of(item_text)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        out.append((key, len(words), len(hit), len(found), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hits_equal_those_of_every_window(spark, seed):
    """Made-up texts over few words, so that shared windows of all lengths and ties occur."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["the", "a", "über", "x1", "of", "Été", "zz", "q"]) if draw.random() < 0.5 else str(draw.randrange(400))
    text = lambda n: "".join(word() + draw.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(draw.choice([2, 5, 12, 13, 14, 40]))) for i in range(25)] + [(90, ""), (91, None), (92, "the the the the the the the the the the the the the the")]
    docs = []
    for i in range(60):
        parts = [text(draw.randint(0, 30))]
        for _ in range(draw.randint(0, 3)):
            passage = words_of(draw.choice(items)[1])
            low = draw.randint(0, max(0, len(passage) - 1))
            parts += [" ".join(passage[low:low + draw.choice([4, 12, 13, 20, 99])]).upper(), text(draw.randint(0, 9))]
        docs.append((i, " ".join(parts)))
    docs += [(100, None), (101, ""), (102, "the " * 30), (103, "...!!"), (103, "...!!")]
    got = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                            spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items)


def test_items_without_an_id_count_as_hits(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, f"a {passage} b"), (2, "a short one"), (3, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), (None, "short one"), (7, "short one")], "item_id int, text string")
    assert sorted(map(tuple, benchmark_overlap(docs, items).collect())) == [(1, 22, 20, 0, []), (2, 3, 2, 1, ["7"]), (3, 1, 0, 0, [])]


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 3, 4)], "doc_id long, text string, row int, item int")
    items = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, items).collect()] == [(1, 2, 0, 0, [])]
    assert benchmark_overlap(docs.limit(0), items).collect() == []
