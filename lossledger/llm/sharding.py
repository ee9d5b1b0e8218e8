"""Shards of nearly equal size from groups of documents that must stay together.

Karmarkar-Karp differencing: every group starts as a partition of its own, with all bytes
in one part.  The two partitions with the largest spread are combined again and again, the
largest part of one with the smallest of the other, until one partition is left.

Tasks first do this for their own groups, which gives bundles that are small next to a
shard.  The bundles, whose number hardly grows with the data, are then dealt the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.numbering import number_rows
from lossledger.llm.storage import Workspace

#: Groups that one task bundles, and bundles per shard that all tasks make together.
TASK_GROUPS = 20_000
BUNDLES = 64


def balanced_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Puts documents into `shards` shards of nearly equal bytes, equal texts together.

    A document's size is its text's UTF-8 bytes plus `overhead` (a null text has none and
    counts as empty).  Shards differ by little more than chance leaves after differencing,
    unless a single group of equal texts is larger than a shard's fair part: it stays whole.

    Returns one row per row of `docs`: `id_col`, size, text_crc32, shard (0 up to shards - 1)
    and slot, gapless from 0 in each shard.  Shard and slot depend on the rows alone, not on
    how they are stored.  Repeated rows are placed like other equal texts.
    """
    space = Workspace(docs.sparkSession, "sharding")
    sized = space.keep(docs.select(F.col(id_col).alias("id"), *_content(text_col, overhead)), "sized")
    rows = sized.join(_placed(sized, shards, space), CONTENT).withColumn("order", F.xxhash64("id", "content"))
    return number_rows(rows, ["shard"], "order", "slot", sized.count()).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def with_shards(docs: DataFrame, shards: int = 40, text_col: str = "text", overhead: int = 16, name: str = "shard") -> DataFrame:
    """`docs` with the shard of each row, as `balanced_shards` finds it, in the column `name`."""
    space, key = Workspace(docs.sparkSession, "sharding"), F.struct(*_content(text_col, overhead))
    placed = _placed(space.keep(docs.select(*_content(text_col, overhead)), "sized"), shards, space)
    placed = placed.select(F.struct(*CONTENT).alias("_content"), F.col("shard").alias("_shard"))
    return docs.join(placed, key == F.col("_content")).select(*[docs[c] for c in docs.columns if c != name], F.col("_shard").alias(name))


#: Equal texts have equal values here; 96 bits of hash and the size tell others apart.
CONTENT = ["size", "text_crc32", "content"]


def _content(text_col: str, overhead: int) -> list[Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [x.alias(name) for x, name in zip(((F.octet_length(text) + overhead).cast("long"), F.crc32(text), F.xxhash64(text)), CONTENT)]


def _placed(sized: DataFrame, shards: int, space: Workspace) -> DataFrame:
    """The shard of each different text."""
    groups = sized.groupBy(CONTENT).agg(F.sum("size").alias("bytes"))
    tasks = max(16, groups.count() // TASK_GROUPS)
    bundles = -(-BUNDLES * shards // tasks)
    parts = space.keep(groups.withColumn("task", F.pmod("content", F.lit(tasks))).groupBy("task").applyInPandas(
        lambda groups: _bundle(groups, bundles), "task long, content long, text_crc32 long, size long, part int, bytes long"), "parts")
    sums = parts.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values(["bytes", "task", "part"], ascending=[False, True, True])
    dealt = sums[["task", "part"]].assign(shard=difference(_alone(sums["bytes"], shards))[:, 0])
    return parts.join(sized.sparkSession.createDataFrame(dealt, "task long, part int, shard int"), ["task", "part"]).select(*CONTENT, "shard")


def _bundle(groups: pd.DataFrame, bundles: int) -> pd.DataFrame:
    groups = groups.sort_values(["bytes", "content", "text_crc32"], ascending=[False, True, True], ignore_index=True)
    return groups.assign(part=difference(_alone(groups["bytes"], bundles))[:, 0])


def _alone(sizes: pd.Series, parts: int) -> np.ndarray:
    """A partition for each size, which fills the first part."""
    start = np.zeros((len(sizes), parts), dtype=np.int64)
    start[:, 0] = sizes
    return start


def difference(partitions: np.ndarray) -> np.ndarray:
    """Combines partitions (rows of part sizes, largest first); returns where each part goes."""
    count, shards = partitions.shape
    sums = list(partitions)
    heap = [(int(row[-1] - row[0]), k) for k, row in enumerate(sums)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(-total, kind="stable")
        merged.append((a, b, order))
        sums.append(total[order])
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    place = np.empty((len(sums), shards), dtype=np.int32)
    place[-1:] = np.arange(shards)
    for k in range(len(merged) - 1, -1, -1):
        a, b, order = merged[k]
        place[a, order] = place[count + k]
        place[b] = place[a, ::-1]
    return place[:count]
