"""Repeated and nearly repeated lines of documents, by an edit-distance join.

A line within `edits` edits of another keeps at least one of the other's edits + 1 segments
unchanged, and that segment can only have moved a little.  So segments are indexed with the
line length and their number, and each line looks up the few substrings of itself that could
be such a segment.  Only lines that meet in the index are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.components import connected_components
from lossledger.llm.storage import Workspace


#: Lines below the full length may differ by one edit for so many characters.
AN_EDIT = 10


def repeated_lines(docs: DataFrame, edits: int = 2, least_length: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds the lines of each document that an earlier line repeats.

    Lines end at line feeds; white space around them is ignored, and blank lines never
    count.  Lines of at least `least_length` characters are alike when at most `edits`
    characters differ (inserted, deleted or replaced), directly or through other lines.  In
    shorter lines it is one for every AN_EDIT characters of the shorter of both, up to `edits`:
    an edit in a few characters makes another line.  The first of them, by document id and then position, stays.

    Returns one row per row of `docs`: `id_col`, n_lines (not blank) and repeated, the sorted
    positions (from 0) of its lines that can go.  Null and empty texts have none.  Rows that
    repeat an id share the positions of all of them; rows without an id are not compared.
    """
    space = Workspace(docs.sparkSession, "line-dedup")
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("at", "line")).select(
        "id", "at", F.btrim("line", F.lit(" \t\r\v\f")).alias("line")).where("line != '' and id is not null")
    length = F.char_length("line")
    comparable = lines.where(_allowed(length, edits, least_length) > 0)
    different = space.keep(comparable.groupBy("line").agg(F.count("*").alias("copies")).select(
        "line", F.xxhash64("line").alias("node"), _letters("line").alias("letters"), "copies", length.alias("length")), "different")
    # Lines that may differ by fewer edits have fewer and longer segments, which fewer lines share.
    characters = different.withColumn("characters", F.encode("line", "UTF-32"))  # four bytes each, found without counting
    indexed, lookups = [], []
    for few in range(1, edits + 1):
        keys, same, own = _lookups("characters", "length", few)
        fitting = _allowed(F.col("length"), edits, least_length) == few
        longer = (_allowed(F.col("length"), edits, least_length) >= few) & (_allowed(F.col("length") - few, edits, least_length) <= few)
        indexed.append(characters.where(fitting).select(
            F.explode(_segments("characters", "length", few)).alias("key"), F.struct("copies", "node", "letters").alias("line")))
        lookups.append(characters.where(longer).select(fitting.alias("fitting"), F.posexplode(keys).alias("at", "key"), "node", "letters").select(
            "key", (F.col("at") < same).alias("same"), (F.col("fitting") & F.col("at").isin(own)).alias("own"), "node", "letters"))
    indexed, lookups = reduce(DataFrame.union, indexed), reduce(DataFrame.union, lookups)

    # The most frequent line of a segment is what its variants were made from, if any is.  All lines
    # that look the segment up are compared with it first, which connects most groups.
    first = indexed.groupBy("key").agg(F.max("line").alias("first"), F.count("*").alias("held"))
    met = lookups.join(first, "key").where("node != first.node").select(
        "key", "same", "own", "node", "letters", F.col("first.node").alias("first"),
        # An edit changes at most two letter counts by one.
        (_letters_apart("letters", "first.letters") <= 2 * edits).alias("close"), (F.col("held") > 1).alias("crowded"))
    met = space.keep(met.where("crowded or close"), "met")
    alike = _alike(met.where("close").select(F.col("first").alias("a"), F.col("node").alias("b")), different, edits, least_length, space, "first")
    groups = space.keep(connected_components(alike, "a", "b"), "first-groups")

    # Other lines of a segment are compared only across groups; in one direction if of equal length.
    grouped = met.where("crowded").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    grouped = space.keep(grouped.join(mixed, "key").select("key", "same", "own", "node", "letters", "group"), "mixed")
    owners = grouped.where("own").select("key", F.col("node").alias("a"), F.col("group").alias("a_group"), F.col("letters").alias("a_letters"))
    across = owners.join(grouped, "key").where(
        (F.col("a_group") != F.col("group")) & ((F.col("a") < F.col("node")) | ~F.col("same"))
        & (_letters_apart("letters", "a_letters") <= 2 * edits))
    more = _alike(across.select("a", F.col("node").alias("b")), different, edits, least_length, space, "across")
    groups = connected_components(alike.union(more), "a", "b")

    places = lines.select("id", "at", F.xxhash64("line").alias("node")).join(groups, "node", "left").select(
        "id", "at", F.coalesce("component", "node").alias("group"))
    places = space.keep(places, "places")
    first = places.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("held")).where("held > 1")
    later = places.join(first, "group").where(F.struct("id", "at") > F.col("first"))
    repeated = later.groupBy("id").agg(F.array_sort(F.collect_set("at")).alias("repeated"))
    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.size(F.filter(
        F.split(text_col, "\n"), lambda x: F.btrim(x, F.lit(" \t\r\v\f")) != "")), F.lit(0)).alias("n_lines"))
    return counted.join(repeated, "id", "left").select(
        F.col("id").alias(id_col), F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def _alike(pairs: DataFrame, different: DataFrame, edits: int, least_length: int, space: Workspace, name: str) -> DataFrame:
    """The pairs of lines that are near enough, by their whole texts."""
    pairs = space.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{name}-pairs")
    # Stored, their size is known: texts move only where many lines met.
    wanted = space.keep(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"), f"{name}-wanted")
    texts = space.keep(different.join(wanted, "node").select("node", "line"), f"{name}-texts")
    compared = pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b")
    few = _allowed(F.least(F.char_length("a_line"), F.char_length("b_line")), edits, least_length)
    near = reduce(lambda x, y: x | y, [(few == k) & within_edits("a_line", "b_line", k) for k in range(1, edits + 1)])
    return space.keep(compared.where(near).select("a", "b"), f"{name}-alike")


def without_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the lines that `repeated_lines` found; all columns stay."""
    gone = repeated.where(F.size("repeated") > 0).select(F.col(id_col).alias("_id"), F.col("repeated").alias("_gone")).dropDuplicates(["_id"])
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("_gone", at)), "\n")
    joined = docs.join(gone, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept)).select(docs.columns)


def _allowed(length: Column, edits: int, least_length: int) -> Column:
    """By how many edits lines of this length may differ."""
    return F.when(length >= least_length, edits).otherwise(F.least(F.lit(edits), F.greatest(F.lit(0), F.floor(length / AN_EDIT).cast("int"))))


def _segments(characters: str, length: str, edits: int) -> Column:
    """Keys of the segments of a line."""
    return F.array(*[_key(characters, length, edits, 0, k, 0) for k in range(edits + 1)])


def _lookups(characters: str, length: str, edits: int) -> tuple[Column, int, list[int]]:
    """Keys of all segments that a line up to `edits` shorter can have in common with this one.

    The first ones, as many as the second result tells, are for lines of the same length; the
    third result tells which of them are the line's own segments.
    """
    keys, same, own = [], 0, []
    for shorter in range(edits + 1):
        for k in range(edits + 1):
            # Edits to the left of the segment move it; those to the right must undo the rest.
            low, high = max(-k, shorter - (edits - k)), min(k, shorter + edits - k)
            if not shorter:
                own.append(len(keys) - low)
            keys += [_key(characters, length, edits, shorter, k, move) for move in range(low, high + 1)]
        same = same or len(keys)
    return F.array(*keys), same, own


def _key(characters: str, length: str, edits: int, shorter: int, k: int, move: int) -> Column:
    """Hash of what stands in a line at segment k of a line `shorter` characters shorter, moved by `move`."""
    short = f"({length} - {shorter})"
    start, end = (f"cast({part} * {short} div {edits + 1} as int)" for part in (k, k + 1))
    return F.expr(f"xxhash64({edits}, {short}, {k}, substring({characters}, 4 * ({start} + {move}) + 1, 4 * ({end} - {start})))")


#: Letters whose counts tell most lines apart before they are compared, and the bits kept of each count.
LETTERS, COUNT_BITS = "etaonisrhldc", 5
WRAP = 1 << COUNT_BITS


def _letters(line: str) -> Column:
    """The counts of LETTERS modulo WRAP, side by side in one number."""
    count = lambda x: (F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(x), F.lit("")))).bitwiseAND(WRAP - 1).cast("long")
    return reduce(lambda x, y: x.bitwiseOR(y), [F.shiftleft(count(x), COUNT_BITS * k) for k, x in enumerate(LETTERS)])


def _letters_apart(left: str, right: str) -> Column:
    """How much the counts in two columns differ at least."""
    total = F.lit(0)
    for k in range(len(LETTERS)):
        count = lambda column: F.shiftright(column, COUNT_BITS * k).bitwiseAND(WRAP - 1)
        off = F.abs(count(left) - count(right))
        total = total + F.least(off, WRAP - off)
    return total


def within_edits(left: str, right: str, edits: int) -> Column:
    """Whether two texts are at most `edits` edits apart.

    Walks over the characters of one text and keeps, for each number of errors, a word of
    bits: bit d tells that the other text can be d - edits characters ahead.  All cells of
    the band move with a few shifts and ands.
    """
    band = 2 * edits + 1
    errors = [f"e{k}" for k in range(edits + 1)]

    def state(values: list[Column]) -> Column:
        return F.struct(*[value.cast("long").alias(name) for name, value in zip(errors, values)])

    def step(before: Column, same: Column) -> Column:
        after = [before["e0"].bitwiseAND(same)]
        for k in range(1, edits + 1):
            less = before[errors[k - 1]]
            ahead = F.shiftleft(after[-1], 1).bitwiseAND((1 << band) - 1)
            after.append(before[errors[k]].bitwiseAND(same).bitwiseOR(less).bitwiseOR(F.shiftright(less, 1)).bitwiseOR(ahead))
        return state(after)

    def walk(texts: Column) -> Column:
        def matches(character: Column, at: Column) -> Column:
            """Bit d: this character of the left text equals character at + d - edits of the right."""
            bits = [F.when(F.get(texts["right"], at + (d - edits)) == character, 1 << d).otherwise(0) for d in range(band)]
            return reduce(lambda x, y: x.bitwiseOR(y), bits).cast("long")

        start = [F.lit(sum(1 << edits + j for j in range(k + 1))) for k in range(edits + 1)]
        return F.aggregate(F.transform(texts["left"], matches), state(start), step)[errors[-1]]

    # The array binds the characters to a variable, so that each text is split once.
    characters = F.array(F.struct(_characters(left).alias("left"), _characters(right).alias("right")))
    further = F.char_length(right) - F.char_length(left)
    reached = F.call_function("shiftright", F.transform(characters, walk)[0], F.greatest(further + edits, F.lit(0))).bitwiseAND(1) == 1
    return F.when(F.abs(further) > edits, False).otherwise(reached)


def _characters(text: str) -> Column:
    return F.slice(F.split(text, ""), F.lit(1), F.char_length(text))
