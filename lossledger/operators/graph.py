"""Connected groups of municipalities linked by shared named disasters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.functions.text import upper_strip
from lossledger.session import ensure_checkpoint_dir


def storm_linked_groups(events: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Connected components of the municipality-storm graph.

    Nodes are normalised (province, municipality) pairs; a storm links every
    place it hit.  Labels start as 'PROVINCE|MUNICIPALITY' and each round
    passes the smallest label through storms (storm label = min over its
    places, place label = min over its storms), then lets every place take
    its label's own label.  Labels are always places of the same group and
    only decrease, so the fixed point is the smallest place of each group.  Only the small distinct
    (place, storm) edge list is iterated, and each round's labels are
    checkpointed to the shared checkpoint folder so lineage stays short.
    The loop ends when no label changes (``max_rounds`` only guards against
    a runaway job and raises rather than return a partial answer).
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    rows = events.select(upper_strip("province").alias("p"), upper_strip("municipality").alias("m"),
                         upper_strip("disaster_name").alias("storm")).where(
        F.col("p").isNotNull() & F.col("m").isNotNull())
    node = F.concat(F.col("p"), F.lit("|"), F.col("m"))
    # One scan of the loss rows: distinct (place, storm) pairs, checkpointed.
    pairs = rows.select("p", "m", node.alias("node"), "storm").distinct().checkpoint()
    nodes = pairs.select("p", "m", "node").distinct()
    edges = pairs.where(F.col("storm").isNotNull()).select("node", "storm")
    labels = nodes.select("node", F.col("node").alias("label"))
    for _ in range(max_rounds):
        storm_label = edges.join(labels, "node").groupBy("storm").agg(F.min("label").alias("sl"))
        via = edges.join(storm_label, "storm").groupBy("node").agg(F.min("sl").alias("vl"))
        hopped = labels.join(via, "node", "left").select(
            "node", F.col("label").alias("_old"),
            F.least("label", F.coalesce("vl", "label")).alias("label"))
        # Pointer jumping: adopt the label of one's label, which shortens long
        # chains of storms from linear to about logarithmic rounds.
        jump = hopped.select(F.col("node").alias("label"), F.col("label").alias("_jl"))
        updated = hopped.join(jump, "label", "left").select(
            "node", F.least("label", F.coalesce("_jl", "label")).alias("label"), "_old")
        updated = updated.select("node", "label", (F.col("label") < F.col("_old")).alias("_changed")) \
            .checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"storm groups did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (nodes.join(labels, "node").join(sizes, "label")
            .select(F.col("p").alias("province"), F.col("m").alias("municipality"),
                    F.col("label").alias("group_id"), "group_size"))
