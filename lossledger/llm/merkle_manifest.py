"""A Merkle tree over the rows of a dataset, with a proof for each row.

Whoever holds the root can check any single row with its proof, without the dataset.  Rows
are the leaves of one tree per group; the groups' roots are the leaves of the last tree.  In
a tree two neighbours at a time are hashed to a parent, an odd one out alone, until one is left.

A tree is built in aligned blocks of 256 nodes.  A block keeps each of its levels as the joined
hex digests of that level, so pairs and siblings are substrings at fixed places, and whole levels
are hashed by SQL expressions.  The blocks' top nodes form the next blocks; only the
small tables of blocks are joined, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.llm.storage import Workspace

#: Levels that one block spans, and the nodes of its lowest level.
BLOCK_LEVELS = 8
BLOCK_NODES = 2**BLOCK_LEVELS

_LAST = "element_at(levels, -1)"
# A level's parents are the digests of its substrings of two digests; the last may hold one.
_PARENTS = f"""array_join(transform(sequence(0, (length({_LAST}) - 1) div 128),
                                    pair -> sha2(substring({_LAST}, 128 * pair + 1, 128), 256)), '')"""
_LEVELS = f"""aggregate(array_repeat(0, height), array(lowest),
                        (levels, step) -> concat(levels, array(cast({_PARENTS} as binary))))"""
# What stands beside node `place` in its pair, on each level below the top.
_SIBLINGS = """transform(slice(levels, 1, height), (level, up) -> struct(
    cast(substring(level, 64 * (shiftright(node.place, up) - shiftright(node.place, up) % 2) + 1,
                   64 * (shiftright(node.place, up) % 2)) as string) as before,
    cast(substring(level, 64 * shiftright(node.place, up) + 65, 64 * (1 - shiftright(node.place, up) % 2)) as string) as after))"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of values as text, each after its length in bytes, so that no two rows read alike; null is `-`."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
             for text in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a row digest and its proof lead to."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                    id_col: str = "doc_id", group_col: str = "lang", keep: Sequence[str] = ()) -> DataFrame:
    """`id_col`, the columns in `keep`, `leaf`, `subroot`, `root` and `siblings` for every row.

    `leaf` is the digest of `columns`.  Leaves of a group ascend by id, then digest, so repeated
    ids and rows have a fixed order; missing ids come first.  Rows without a group form the first
    group.  `siblings` is the proof: what stands before and after the node on each level, from
    the leaf to the root.  An empty table gives no rows.  Other columns of `docs` are ignored.
    """
    space = Workspace(docs.sparkSession, "merkle")
    rows = docs.select(F.col(group_col).alias("tree"), F.struct(F.col(id_col).alias("id"), row_digest(*map(F.col, columns)).alias("leaf")).alias("order"),
                       F.struct(F.lit(0).alias("_"), *keep).alias("kept")).withColumn("digest", F.col("order.leaf"))
    groups = space.keep(_tree(space, rows, "rows"), "group-trees")
    subroots = groups.select("tree", "root").distinct().select(
        F.lit(0).alias("tree"), F.struct(F.col("tree").alias("group")).alias("order"), F.lit(None).cast("int").alias("kept"), F.col("root").alias("digest"))
    last = space.keep(_tree(space, subroots, "subroots").select("order.group", F.col("root").alias("top"), F.col("siblings").alias("above")), "last-tree")
    return groups.join(last, F.col("tree").eqNullSafe(F.col("group"))).select(
        F.col("order.id").alias(id_col), *[F.col("kept")[name].alias(name) for name in keep], F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("siblings", "above").alias("siblings"))


def _tree(space: Workspace, rows: DataFrame, name: str) -> DataFrame:
    """Adds the `root` and `siblings` of each row within its `tree`, whose leaves ascend by `order`."""
    nodes, height, blocks = _numbered(space, rows, name), 0, []
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while not blocks or largest > 1:
        blocks.append(space.keep(_blocks(nodes), f"{name}-blocks-{height}"))
        nodes = blocks[-1].select("tree", F.col("block").alias("place"), F.expr(f"(size + {BLOCK_NODES - 1}) div {BLOCK_NODES}").alias("size"),
                                  F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).cast("int").alias("order"), F.lit(None).cast("int").alias("kept"))
        largest, height = -(-largest // BLOCK_NODES), height + 1
    proofs = None
    for table in reversed(blocks):
        if proofs is None:
            table = table.withColumns({"root": F.element_at("levels", -1).cast("string"), "above": F.array().cast("array<struct<before:string,after:string>>")})
        else:
            upper = proofs.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "root", F.col("siblings").alias("above"))
            table = table.join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_place")))
        proofs = table.select("tree", "block", "root", F.explode(F.expr(
            f"transform(nodes, node -> struct(node, concat({_SIBLINGS}, above) as siblings))")).alias("proof")).select(
            "tree", (F.col("block") * BLOCK_NODES + F.col("proof.node.place")).alias("place"), "root",
            "proof.node.order", "proof.node.digest", "proof.node.kept", "proof.siblings")
    return proofs


def _numbered(space: Workspace, rows: DataFrame, name: str) -> DataFrame:
    """Adds each row's `place` in its tree and the tree's `size`.

    Rows are sorted over all partitions, so a tree that holds most rows is sorted by many tasks.
    """
    stored = space.keep(rows, name)
    ranges = stored.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order")
    ranges = space.keep(ranges.withColumn("at", F.monotonically_increasing_id()), f"{name}-sorted").withColumn("range", F.shiftright("at", 33))
    starts = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = space.keep(starts.select(F.col("tree").alias("_tree"), F.col("range").alias("_range"), (earlier - F.col("first")).alias("shift"),
                                      F.sum("held").over(tree).alias("size")), f"{name}-starts")
    return ranges.join(starts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("range") == F.col("_range"))).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "order", "kept")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes gathered into aligned blocks, with the levels above them up to the block's top."""
    node = F.struct((F.col("place") % BLOCK_NODES).cast("int").alias("place"), "digest", "order", "kept")
    blocks = nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK_NODES}").alias("block")).agg(F.collect_list(node).alias("nodes"))
    blocks = blocks.withColumn("nodes", F.array_sort("nodes", lambda a, b: a["place"] - b["place"]))
    # A tree of one block ends at its only top node; a block of a larger tree ends where the next block begins.
    height = F.expr(f"if(size > {BLOCK_NODES}, {BLOCK_LEVELS}, if(size = 1, 0, length(bin(size - 1))))")
    lowest = F.array_join(F.transform("nodes", lambda n: n["digest"]), "").cast("binary")
    return blocks.withColumns({"height": height, "lowest": lowest}).withColumn("levels", F.expr(_LEVELS)).drop("lowest")
