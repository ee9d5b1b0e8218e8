import random

from lossledger.llm.line_dedup import repeated_lines, within_edits, without_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(draw, line, edits):
    line = list(line)
    for _ in range(edits):
        at = draw.randrange(len(line) + 1)
        line[at:at + draw.choice([0, 1])] = draw.choice([[], ["é"], ["a"], ["b"]])
    return "".join(line)


def test_edit_distance_bits(spark):
    draw = random.Random(1)
    pairs = [("", ""), ("", "ab"), ("abc", ""), ("ab", "ba")]
    for _ in range(400):
        a = "".join(draw.choices("abé", k=draw.randint(0, 12)))
        pairs.append((a, edited(draw, a, draw.randint(0, 4))))
    frame = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    for edits in (1, 2, 3):
        got = frame.select("a", "b", within_edits("a", "b", edits).alias("near")).collect()
        assert [r for r in got if r.near != (distance(r.a, r.b) <= edits)] == []


def expected(rows, edits, least):
    lines = sorted((key, at, line.strip(" \t\r\v\f")) for key, text in rows for at, line in enumerate((text or "").split("\n")) if line.strip(" \t\r\v\f"))
    texts = sorted({line for _, _, line in lines})
    group = {line: line for line in texts}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(texts):
        for b in texts[:i]:
            if min(len(a), len(b)) >= least and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits:
                group[root(a)] = root(b)
    seen, gone = set(), {key: [] for key, _ in rows}
    for key, at, line in lines:
        if root(line) in seen:
            gone[key].append(at)
        seen.add(root(line))
    return sorted((key, sum(k == key for k, _, _ in lines), gone[key]) for key, _ in rows)


def test_repeated_lines_equal_those_of_all_pairs(spark):
    """Made-up documents from a few lines, copied with up to three edits."""
    draw = random.Random(2)
    base = ["".join(draw.choices("abc é", k=draw.choice([3, 9, 10, 11, 14, 30]))) for _ in range(14)]
    rows = [(i, "\n".join(edited(draw, draw.choice(base), draw.choice([0, 0, 1, 2, 3])) for _ in range(draw.randint(0, 6)))) for i in range(45)]
    rows += [(90, None), (91, ""), (92, "\n \n"), (93, "same\nsame\r\n same"), (94, "x" * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_lines(docs, edits=2, least_length=10)
    assert sorted(map(tuple, found.collect())) == expected(rows, 2, 10)
    kept = {r.doc_id: r.text for r in without_lines(docs, found).collect()}
    assert kept[93] == "same" and kept[90] is None and kept[94] == "x" * 30000


def test_short_lines_may_differ_by_fewer_edits(spark):
    """Made-up footers and short answers."""
    lines = ["Last updated on 3 March 2021", "Last updated on 4 March 2021", "Last updated on 14 March 2021", "Page 10 of 30", "Page 11 of 30", "Page 22 of 30", "Yes", "Yet", "Chapter 1", "Chapter 2"]
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert [r.doc_id for r in sorted(found) if r.repeated] == [1, 2, 4]


def test_lines_of_all_lengths_equal_those_of_all_pairs(spark):
    """Made-up lines around the lengths where another edit is allowed."""
    draw = random.Random(5)
    base = ["".join(draw.choices("abcdefgh ", k=k)).strip() for k in [8, 9, 10, 11, 18, 19, 20, 21, 22, 38, 39, 40, 41] for _ in range(3)]
    lines = sorted({edited(draw, x, k).strip() for x in base for k in (0, 1, 1, 2, 2, 3)})
    allowed = lambda a, b: 2 if min(len(a), len(b)) >= 20 else min(len(a), len(b)) // 10
    group = {x: x for x in lines}
    root = lambda x: x if group[x] == x else root(group[x])
    for i, a in enumerate(lines):
        for b in lines[:i]:
            if abs(len(a) - len(b)) <= 2 and allowed(a, b) and distance(a, b) <= allowed(a, b):
                group[root(a)] = root(b)
    first = {}
    for i, x in enumerate(lines):
        first.setdefault(root(x), i)
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.repeated} == set(range(len(lines))) - set(first.values())


def test_lines_with_hundreds_of_a_letter(spark):
    """Letter counts wrap around at 256, in both directions."""
    rows = [(i, "r" * n + "e" * m + "q" * 50) for i, (n, m) in enumerate([(255, 0), (256, 1), (257, 127), (256, 128), (130, 5), (100, 5)])]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(rows, 2, 40)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a\na", 5, 6), (None, "a", 5, 6)], "doc_id long, text string, line int, repeated int")
    assert sorted(map(tuple, repeated_lines(docs).collect()), key=str) == [(1, 2, [1]), (None, 1, [])]
    assert repeated_lines(docs.limit(0)).collect() == []
