"""Exact similarity join of documents on their word n-gram sets.

All n-grams have one global order, rare ones first.  Two sets that are similar enough
must share an n-gram among the first few of each (the prefix), so only documents that
meet in a prefix n-gram become candidates.  Most of these share a passage and no more; a
sketch of each set, far smaller than its text, rules them out before any text moves.  The
other candidates are then checked in prefix trees:
the sets that one document is compared with are visited in sorted order, which is a
depth-first walk of their trie.  What two neighbours have in common is counted once, and
a branch is left as soon as the n-grams that remain cannot reach the required overlap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.components import connected_components
from lossledger.llm.storage import Workspace
from lossledger.llm.words import SPACED, cut, distinct, find_words, mix, return_memory, slices, text_ngrams

#: Counters of the frequency sketch that orders the n-grams: SLOTS in all, BLOCK in a row.
SLOT_BITS = 21
BLOCK_BITS = 15

#: Prefix n-grams are brought together in so many passes, each for its share of all n-grams, so that
#: only that share lies on disk at a time.
PASSES = 2

#: Sets, and n-grams in them, of one block where all pairs of a group are compared.
BLOCK_SETS = 2048
BLOCK_GRAMS = 1 << 20


def ngram_jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = 5, percent: int = 75, count_links: bool = False) -> DataFrame:
    """Each document's number of distinct word n-grams and its group of near copies.

    Words are runs of characters other than white space, lower-cased in A-Z; a text of
    fewer than `size` words is one n-gram.  Two documents are linked when their sets'
    Jaccard similarity is at least `percent` / 100, and groups are what links connect.

    Returns one row per row of `docs`: `id_col`, n_shingles and component_id, the smallest
    id in the group.  Null, empty and blank texts have no n-grams and are alone in their
    group.  A row without an id is linked with nothing and has no component_id.  Repeated
    rows share a group.  Other columns of `docs` are ignored.

    With `count_links` there is also n_links, the number of other rows that the row is linked
    with.  Groups alone need few comparisons; this compares all different texts of a group.
    """
    space = Workspace(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counted = space.keep(texts.mapInArrow(
        partial(_profile, size=size), "id long, n_shingles long, ngrams long, sketch binary, block int, part int, counts binary"), "counted")
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(counted.where("block is not null")))
    profile = space.keep(counted.where("block is null").select("id", "n_shingles", "ngrams", "sketch"), "profile")
    space.drop("counted")

    meetings = reduce(DataFrame.union, [space.keep(
        texts.where("id is not null").mapInArrow(partial(_prefixes, size=size, percent=percent, rarity=rarity, turn=turn),
                                                 "gram long, place long, ngrams long")
        .repartition("gram").sortWithinPartitions("gram", "place", "ngrams")
        .mapInArrow(_shared, "gram long, place long, ngrams long, first_place long, first long, crowded boolean"), f"meetings-{turn}")
        for turn in range(PASSES)])
    check = partial(_linked, texts=texts, profile=profile, size=size, percent=percent, rarity=rarity, space=space)

    # The document with the fewest rarer n-grams is what its copies were made from, if any
    # is.  Comparing the others with it alone connects most groups.
    likely = space.keep(_possible(meetings.select(
        F.col("first").alias("a"), F.col("first_place").alias("a_place"),
        F.col("ngrams").alias("b"), F.col("place").alias("b_place")), percent), "likely")
    links = check(likely, name="first")
    groups = space.keep(connected_components(links, "a", "b"), "groups")

    # Where documents of several groups still meet, every pair across groups is checked.  An
    # n-gram of two sets has no pair but the one that was compared.
    grouped = meetings.where("crowded").select("gram", "ngrams", "place").join(
        groups.withColumnRenamed("node", "ngrams"), "ngrams", "left").withColumn(
        "component", F.coalesce("component", "ngrams"))
    mixed = (grouped.groupBy("gram", "component").count()
             .groupBy("gram").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
             .where("groups > 1").select("gram", "largest"))
    members = space.keep(grouped.join(mixed, "gram"), "members")
    apart = members.where("component != largest").select("gram", F.col("ngrams").alias("a"), F.col("place").alias("a_place"), F.col("component").alias("a_group"))
    across = apart.join(members.select("gram", F.col("ngrams").alias("b"), F.col("place").alias("b_place"), F.col("component").alias("b_group")),
                        "gram").where("a_group != b_group")
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    more = check(_possible(across, percent).select(ordered).distinct().join(likely.select(ordered), ["a", "b"], "left_anti"), name="across")
    component = connected_components(links.union(more), "a", "b").withColumnRenamed("node", "ngrams")

    rooted = space.keep(profile.join(component, "ngrams", "left").select(
        "id", "ngrams", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "ngrams")).alias("root")), "rooted")
    space.drop(*(f"meetings-{turn}" for turn in range(PASSES)), "members", "groups", "profile")
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    columns = [F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")]
    if count_links:
        counts = _link_counts(rooted.where("root is not null"), texts, size, percent, space)
        rooted = rooted.join(counts, "ngrams", "left")
        columns.append(F.when(F.col("root").isNull(), 0).otherwise(F.col("links")).cast("long").alias("n_links"))
    return rooted.join(smallest, "root", "left").select(columns)


def _link_counts(rooted: DataFrame, texts: DataFrame, size: int, percent: int, space: Workspace) -> DataFrame:
    """For each different set, with how many other rows one of its rows is linked.

    The sets of a group are dealt to blocks, and each task compares two blocks: no pair is a
    row of its own, and a group of any size is the work of many tasks.
    """
    different = space.keep(rooted.groupBy("root", "ngrams").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")), "different")
    blocks = different.groupBy("root").agg(F.count("*").alias("sets"), F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_GRAMS)).cast("int").alias("blocks")).where("sets > 1")
    visits = different.join(blocks.select("root", "blocks"), "root").withColumn("block", F.pmod(F.xxhash64("ngrams"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    visits = space.keep(visits.select("id", "root", "ngrams", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")), "visits")
    ids = space.keep(visits.select("id").distinct(), "visitors")  # stored, its size is known: if small, other texts need no shuffle
    linked = texts.join(ids, "id", "left_semi").join(visits, "id").groupBy("root", "low", "high").applyInArrow(
        lambda table: _links_between(table, size, percent), "ngrams long, links long")
    linked = space.keep(linked.groupBy("ngrams").agg(F.sum("links").alias("links")), "linked")
    return different.join(linked, "ngrams", "left").select("ngrams", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))


def _links_between(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Rows linked with each set of two blocks, or of one with itself, by the sets' overlaps."""
    found: dict[int, tuple[np.ndarray, int, int]] = {}
    for batch in table.to_batches():
        wanted, copies, block = (batch.column(name).to_pylist() for name in ("ngrams", "copies", "block"))
        for row, grams, whole in _sets(batch, size):
            if whole == wanted[row]:  # a repeated id may have another text too
                found[whole] = grams, copies[row], block[row]
    lengths, copies, block = (np.array(x, dtype=np.int64) for x in ([len(x[0]) for x in found.values()], [x[1] for x in found.values()], [x[2] for x in found.values()]))
    owner = np.repeat(np.arange(len(found)), lengths)
    _, gram, held = np.unique(np.concatenate([x[0] for x in found.values()]), return_inverse=True, return_counts=True)
    owner, gram = owner[held[gram] > 1], gram[held[gram] > 1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], np.unique(gram[order], return_inverse=True)[1]
    common, step = np.zeros((len(found), len(found)), dtype=np.float32), 2048
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, step):
        first, last = np.searchsorted(gram, [low, low + step])
        has = np.zeros((len(found), step), dtype=np.float32)
        has[owner[first:last], gram[first:last] - low] = 1
        common += has @ has.T
    links, one_block = np.zeros(len(found), dtype=np.int64), table["low"][0].as_py() == table["high"][0].as_py()
    for row, shared in enumerate(common):
        similar = (100 + percent) * shared.astype(np.int64) >= percent * (lengths[row] + lengths)
        similar[row] = False
        links[row] = copies[similar & (one_block | (block != block[row]))].sum()
    return pa.table({"ngrams": pa.array(found.keys(), pa.int64()), "links": pa.array(links)})


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose overlap can be large enough if they first meet at this n-gram."""
    size = lambda side: F.col(f"{side}_place").bitwiseAND(0xFFFFFFFF)
    left = lambda side: size(side) - F.shiftright(f"{side}_place", 32)
    return (pairs.where((F.col("a") != F.col("b"))
                        & ((100 + percent) * F.least(left("a"), left("b")) >= percent * (size("a") + size("b"))))
            .select("a", "b").distinct())


def _linked(pairs: DataFrame, name: str, texts: DataFrame, profile: DataFrame, size: int, percent: int, rarity, space: Workspace) -> DataFrame:
    """The pairs of n-gram sets that are similar enough, by their whole sets.

    Pairs whose sketches differ too much are left out first.  Of the others, the text of each b
    travels to its a, and a's own text to each part of its partners; the sets are built where
    they are compared, since texts are smaller and compress.
    """
    pairs = space.keep(pairs, f"{name}-candidates")
    source = profile.join(pairs.select(F.col("a").alias("ngrams")).union(pairs.select("b")).distinct(), "ngrams").groupBy("ngrams").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    source = space.keep(source, f"{name}-source")
    side = lambda x: source.select(F.col("ngrams").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(partial(_within_reach, percent=percent), "a long, b long")
    pairs = space.keep(pairs.withColumn("part", F.pmod("b", F.lit(16))), f"{name}-pairs")
    visits = pairs.select("a", "part", F.col("b").alias("ngrams")).union(
        pairs.select("a", "part", F.col("a").alias("ngrams")).distinct())
    visits = space.keep(visits.join(source.select("ngrams", "id"), "ngrams"), f"{name}-visits")
    ids = space.keep(visits.select("id").distinct(), f"{name}-ids")  # stored, its size is known: if small, other texts need no shuffle
    sets = (texts.join(ids, "id", "left_semi").join(visits, "id").select("a", "part", "ngrams", "text").repartition("a", "part")
            .mapInArrow(partial(_ordered_sets, size=size, rarity=rarity), "a long, b long, grams binary")
            .sortWithinPartitions("a", F.col("a") != F.col("b"), "grams"))
    return space.keep(sets.mapInArrow(partial(_walk_tries, percent=percent), "a long, b long"), f"{name}-links")


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Row number, distinct n-gram hashes and the set's own hash."""
    texts = batch.column("text")
    for low, high in slices(texts):
        for row, grams in enumerate(text_ngrams(find_words(texts.slice(low, high - low), SPACED), size), low):
            grams = distinct(grams)
            yield row, grams, int(mix(grams.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _sketch(grams: np.ndarray) -> bytes:
    """About one bit for each n-gram of the set: whether an odd number of them falls on it."""
    bits = max(64, 1 << (len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _folded(sketch: bytes, bits: int) -> int:
    """The sketch that the same set would have with fewer bits."""
    value, width = int.from_bytes(sketch, "little"), 8 * len(sketch)
    while width > bits:
        width //= 2
        value = (value >> width) ^ (value & ((1 << width) - 1))
    return value


def _within_reach(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that can be similar enough by their sketches.

    An n-gram of both sets changes both sketches alike, so the sets differ in at least as many
    n-grams as their sketches differ in bits.  No similar pair is lost.
    """
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in ("a_size", "b_size", "a_sketch", "b_sketch")))
        kept = []
        for row, (a_size, b_size, a, b) in enumerate(rows):
            bits = 8 * min(len(a), len(b))
            differ = (_folded(a, bits) ^ _folded(b, bits)).bit_count()
            if (100 + percent) * (a_size + b_size - differ) >= 2 * percent * (a_size + b_size):
                kept.append(row)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sizes, hashes and sketches of all sets, then how many sets of this task fall on each counter."""
    counts = np.zeros(1 << SLOT_BITS, dtype=np.uint32)
    names = ["id", "n_shingles", "ngrams", "sketch", "block", "part", "counts"]
    for batch in cut(batches):
        sizes, hashes, sketches, slots, held = [], [], [], [], 0
        for _, grams, whole in _sets(batch, size):
            sizes.append(len(grams))
            hashes.append(whole if len(grams) else None)
            sketches.append(_sketch(grams) if len(grams) else None)
            slots.append(grams >> np.uint64(64 - SLOT_BITS))
            held += len(grams)
            if held > 1 << 20:
                counts += np.bincount(np.concatenate(slots).view(np.int64), minlength=len(counts)).astype(np.uint32)
                slots, held = [], 0
        if held:
            counts += np.bincount(np.concatenate(slots).view(np.int64), minlength=len(counts)).astype(np.uint32)
        none = lambda kind: pa.nulls(len(batch), kind)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(sketches, pa.binary()),
                                          none(pa.int32()), none(pa.int32()), none(pa.binary())], names)
    blocks = [(k, zlib.compress(block.tobytes(), 1)) for k, block in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)) if block.any()]
    none, part = pa.nulls(len(blocks), pa.int64()), TaskContext.get().partitionId() % 16
    yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(blocks), pa.binary()), pa.array([k for k, _ in blocks], pa.int32()), pa.array([part] * len(blocks), pa.int32()),
                                      pa.array([x for _, x in blocks], pa.binary())], names)


def _rarity(counts: DataFrame) -> np.ndarray:
    """Per counter, its count on a logarithmic scale of 12 bits, placed above 52 bits of hash.

    The counters are summed in two steps, so that no task gathers those of all others; their
    number is fixed, whatever the size of the corpus.  Most are small, so they move compressed.
    """
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << BLOCK_BITS, dtype=np.uint64)
        for value in table.column("counts"):
            block = zlib.decompress(value.as_buffer())
            total += np.frombuffer(block, dtype=np.uint32 if len(block) == 4 << BLOCK_BITS else np.uint64)
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    columns = "block int, counts binary"
    summed = counts.select("block", "part", "counts").groupBy("block", "part").applyInArrow(add, columns).groupBy("block").applyInArrow(add, columns)
    total = np.zeros((1 << SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS), dtype=np.uint64)
    for row in summed.collect():
        total[row.block] = np.frombuffer(zlib.decompress(row.counts), dtype=np.uint64)
    return np.minimum(np.log2(1.0 + total.ravel()) * 100, 4095).astype(np.uint64) << np.uint64(52)


def _in_order(grams: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The set as numbers that sort in the global order, rare n-grams first."""
    return np.sort(rarity[(grams >> np.uint64(64 - SLOT_BITS)).view(np.int64)] | grams >> np.uint64(12))


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, rarity, turn: int) -> Iterator[pa.RecordBatch]:
    """Of the first n-grams of each different set of this task, those whose turn it is; place: how many come before, and the set's size."""
    seen: set[int] = set()
    for batch in cut(batches):
        found: list[tuple[np.ndarray, np.ndarray, int]] = []
        for _, grams, whole in _sets(batch, size):
            if len(grams) and whole not in seen:
                seen.add(whole)
                length = len(grams) - -(-percent * len(grams) // 100) + 1
                first = _in_order(grams, rarity.value)[:length]
                places = np.flatnonzero(first % np.uint64(PASSES) == turn)
                found.append((first[places], (places << 32) + len(grams), whole))
        if found:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([x[0] for x in found]).view(np.int64)), pa.array(np.concatenate([x[1] for x in found])),
                pa.array(np.repeat([x[2] for x in found], [len(x[0]) for x in found]))], ["gram", "place", "ngrams"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram and place, those whose gram several sets have, with the gram's first set.

    crowded is false where only two sets have the gram; a gram at a batch's edge counts as crowded.
    """
    opener, waits = np.zeros((3, 0), dtype=np.int64), True  # the last gram's first row; whether it was alone so far
    for batch in batches:
        if not len(batch):
            continue
        rows = np.concatenate([opener, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
        rows = rows[:, np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)))]
        starts = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
        lengths = np.diff(starts, append=rows.shape[1])
        found = np.repeat(lengths > 1, lengths)
        found[0] &= waits
        crowded = lengths > 2
        crowded[[0, -1]] = True
        first = rows[:, np.repeat(starts, lengths)[found]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*rows[:, found], first[1], first[2], np.repeat(crowded, lengths)[found])],
                                         ["gram", "place", "ngrams", "first_place", "first", "crowded"])
        waits = lengths[-1] == 1 and (waits or len(starts) > 1)
        opener = rows[:, starts[-1] : starts[-1] + 1]
    return_memory()


def _ordered_sets(batches: Iterator[pa.RecordBatch], size: int, rarity) -> Iterator[pa.RecordBatch]:
    """Whole sets as bytes that sort like paths of a trie whose upper levels are the common n-grams.

    Rows that repeat an id may hold another text than the one that was asked for; they are left out.
    """
    for batch in cut(batches):
        wanted, rows, paths = batch.column("ngrams").to_pylist(), [], []
        for row, grams, whole in _sets(batch, size):
            if whole == wanted[row]:
                rows.append(row)
                paths.append(_in_order(grams, rarity.value)[::-1].astype(">u8").tobytes())
        kept = batch.select(["a", "ngrams"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(paths, pa.binary())], ["a", "b", "grams"])


def _walk_tries(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The similar pairs among rows sorted by a, then by b's path; a's own set comes first.

    path and common hold the nodes above the last b and how many n-grams a shares with each
    node's path.  closed is the depth of a node below which no set can be similar to a.
    """
    base, path, common, closed = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        links: list[tuple[int, int]] = []
        for a, b, grams in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("grams")):
            other = np.frombuffer(grams.as_buffer(), dtype=">u8").astype(np.uint64)
            if a == b:
                base, path, common, closed = other[::-1], path[:0], common[:0], None
                continue
            depth = min(len(path), len(other))
            differs = np.flatnonzero(path[:depth] != other[:depth])
            depth = int(differs[0]) if len(differs) else depth
            if closed is not None and depth >= closed:
                continue
            below = other[depth:]
            left = np.searchsorted(base, below)  # n-grams of a that can still follow
            same = base[np.minimum(left, len(base) - 1)] == below
            path, common = other, np.concatenate([common[:depth], (common[depth - 1] if depth else 0) + np.cumsum(same)])
            least = np.maximum(np.arange(depth, len(other)) + 1, -(-percent * len(base) // 100))
            hopeless = np.flatnonzero((100 + percent) * (common[depth:] + left) < percent * (len(base) + least))
            closed = depth + int(hopeless[0]) + 1 if len(hopeless) else None
            if closed is None and (100 + percent) * int(common[-1]) >= percent * (len(base) + len(other)):
                links.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])
    return_memory()
