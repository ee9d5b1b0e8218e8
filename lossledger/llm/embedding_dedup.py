"""Near-duplicate vectors by tiles of int8 products with exact error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.components import connected_components
from lossledger.llm.storage import Workspace

#: Vectors in a tile; a task compares two tiles.
TILE = 2048


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links vectors of the same label whose cosine is at least `threshold`.

    Vectors are rounded to int8.  The length of what rounding took from each vector bounds
    how far the cosine of two rounded vectors can be off, so most pairs are decided by the
    small product; only those within the bound are computed again in double precision.
    Equal vectors are compared once.  Every label is cut into tiles, so a label with most
    vectors is spread over many tasks, which return sums and groups instead of pairs.

    Returns one row per row of `vectors`: `id_col`, n_links (other rows linked directly) and
    component_id, the smallest id reachable by links.  Vectors that are null, empty, zero or
    hold a null, NaN or infinite component, and rows without a label, are linked with nothing;
    neither are vectors of different length.  A row without an id counts as a link of others.
    """
    space = Workspace(vectors.sparkSession, "embedding-dedup")
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.col(label_col).isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)))
    rows = space.keep(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), usable.alias("usable"))
                      .withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector"))), "rows")
    kinds = rows.where("usable").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    kinds = space.keep(kinds.withColumn("length", F.size("vector")), "kinds")
    tiles = kinds.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = kinds.join(tiles, ["label", "length"]).withColumn("tile", F.pmod("node", "tiles").cast("int"))
    compared = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "length", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "vector")
    found = space.keep(compared.groupBy("label", "length", "low", "high").applyInArrow(
        lambda table: _compare(table, threshold), "node long, links long, root long"), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node != root").select("node", "root"), "node", "root")
    joined = (rows.select("id", "node").join(links, "node", "left").join(groups, "node", "left")
              .withColumn("root", F.coalesce("component", "node")))
    least = joined.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return joined.join(least, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"))


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """For the vectors of two tiles: rows linked across them, and the group that links make here."""
    node, copies, tile = (table.column(x).to_numpy() for x in ("node", "copies", "tile"))
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    order = np.lexsort((node, tile))
    node, copies, tile = node[order], copies[order], tile[order]
    unit = pc.list_flatten(table.column("vector").combine_chunks()).to_numpy().reshape(len(node), -1)[order]
    unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # so that neither tiny nor huge vectors leave the range of squares
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    linked = linked_pairs(unit[left], unit[right], threshold)
    if low == high:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(node), dtype=np.int64)
    links[left] += linked @ copies[right]
    if low != high:
        links[right] += copies[left] @ linked
    else:
        links += copies - 1
    group = np.arange(len(node))
    while len(left) and len(right):
        before = group.copy()
        group[left] = np.minimum(group[left], np.where(linked, group[right], len(node)).min(axis=1))
        group[right] = np.minimum(group[right], np.where(linked, group[left][:, None], len(node)).min(axis=0))
        group = group[group]
        if (group == before).all():
            break
    return pa.table({"node": node, "links": links, "root": node[group]})


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of unit vectors have a cosine of at least `threshold`."""
    small, step, length, lost = _rounded(left)
    other, other_step, other_length, other_lost = _rounded(right)
    # Sums of int8 products stay exact in this type, which has fast matrix products.
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    about = (small.astype(exact) @ other.astype(exact).T) * step[:, None] * other_step
    off = lost[:, None] * other_length + length[:, None] * other_lost + lost[:, None] * other_lost + 1e-6
    linked = about - off >= threshold
    unsure = np.flatnonzero(~linked & (about + off >= threshold))
    for part in np.array_split(unsure, len(unsure) // 50_000 + 1):
        a, b = np.divmod(part, len(right))
        linked[a, b] = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
    return linked


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows as int8 times a step, the rounded rows' lengths, and the lengths of what rounding took."""
    step = np.abs(unit).max(axis=1, initial=1e-300) / 127
    small = np.rint(unit / step[:, None]).astype(np.int8)
    back = small * step[:, None]
    return small, step, np.linalg.norm(back, axis=1), np.linalg.norm(unit - back, axis=1)
