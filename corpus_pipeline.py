"""Turns raw documents into the shards of a training corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps.  Between
stages the documents are written as Parquet, so a stage starts from stored rows.  Ids may be
missing or repeat, so decisions are about rows: each has a key of its own within a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.llm.decontamination import benchmark_overlap
from lossledger.llm.jobs import contaminated, held_out, table
from lossledger.llm.mixing import draw_order, mix_sources, word_count
from lossledger.llm.ngram_join import ngram_jaccard_groups
from lossledger.llm.quality import quality_scores
from lossledger.llm.sharding import with_shards
from lossledger.llm.storage import Workspace

#: Rules of the mix, one for each source and length, that every executor is sent; more are joined by shuffling.
MOST_RULES = 500_000


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    score = _unused(docs, "score")
    return quality_scores(docs, labels, columns=docs.columns, score_col=score).where(F.col(score) >= 0.5).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows without an id come last."""
    rows, key = _with_keys(docs)
    groups = Workspace(spark, "pipeline").keep(ngram_jaccard_groups(rows, id_col=key).select(F.col(key).alias("row"), "component_id").join(
        rows.select(F.col(key).alias("row"), "doc_id"), "row"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return _without(rows, key, groups.join(first, "row", "left_anti").select("row"))


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passages of the benchmark to speak of."""
    rows, key = _with_keys(docs)
    found = benchmark_overlap(rows, table(spark, tables_dir, "benchmark"), id_col=key)
    return _without(rows, key, found.where(contaminated()).select(key))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a document taken twice is two rows.

    The mix takes documents of one source and length in the order of their draws, so one rule
    for each source and length tells how often a document enters, and no text has to move.
    Where equal draws stand at the end of those that enter once more, the rest are named one by one.
    """
    rows, key = _with_keys(docs)
    space, source, name = Workspace(spark, "pipeline"), F.col("source").cast("string"), F.coalesce("doc_id", key)
    keyed = rows.select(F.struct(name.alias("draw"), F.col(key).alias("row"), source.alias("source")).alias("key"), "text", "source")
    drawn = space.keep(mix_sources(keyed, id_col="key", draw_by="draw").select(
        "key.row", "key.source", "size", "times", draw_order("key.draw").alias("draw")), "drawn")

    rule = _unused(rows, "rule")
    of = lambda field: F.col(f"{rule}.{field}")
    rules = space.keep(drawn.groupBy("source", "size").agg(F.max(F.struct("times", "draw")).alias("most"), F.min("times").alias("least"))
                       .select(F.struct("source", "size", "least", F.col("most.times").alias("most"), F.col("most.draw").alias("last")).alias(rule)), "rules")
    rules = F.broadcast(rules) if rules.count() <= MOST_RULES else rules
    late = drawn.join(rules, F.col("source").eqNullSafe(of("source")) & (F.col("size") == of("size"))).where(
        (F.col("draw") == of("last")) & (F.col("times") < of("most")))
    late = space.keep(late.select(F.col("row").alias(key), F.lit(True).alias(_unused(rows, "late"))), "late")

    more = (draw_order(name) <= of("last")) & F.col(late.columns[1]).isNull()
    taken = F.when(more, of("most")).otherwise(of("least")).cast("int")
    copies = F.when(taken > 0, F.sequence(F.lit(1), taken))
    ruled = rows.join(rules, source.eqNullSafe(of("source")) & (word_count("text") == of("size"))).join(late, key, "left")
    return ruled.select(*docs.columns, F.explode(copies).alias(_unused(docs, "copy"))).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows with their shard, 0 to 39."""
    return with_shards(docs)


def _with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a key each, which stays the same however often they are read.

    Rows of Parquet files are known by their file and their place in it, so they need no copy.
    Others are stored: numbers given while computing them could differ from one time to the next.
    """
    spark, key = docs.sparkSession, _unused(docs, "row")
    if not _plain_parquet(docs):
        return Workspace(spark, "pipeline").keep(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key
    read, path, number = docs.metadataColumn("_metadata"), _unused(docs, "path"), _unused(docs, "number")
    paths = sorted(r[0] for r in docs.select(read["file_path"]).distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), f"{number} long, {path} string")
    placed = docs.select("*", read["file_path"].alias(path), read["row_index"].alias(key)).join(F.broadcast(files), path)
    return placed.select(*docs.columns, (F.shiftleft(number, 40) + F.col(key)).alias(key)), key


def _plain_parquet(docs: DataFrame) -> bool:
    """Whether `docs` are all rows of Parquet files, with nothing done to them yet."""
    plan = docs._jdf.queryExecution().analyzed().toString().strip()
    return plan.startswith("Relation ") and plan.endswith("] parquet") and "\n" not in plan


def _without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Keys are stored first: their size then decides whether the texts have to move."""
    dropped = Workspace(rows.sparkSession, "pipeline").keep(dropped.toDF(key), "dropped")
    return rows.join(dropped, key, "left_anti").drop(key)


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`."""
    space, docs = Workspace(spark, "corpus"), table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.keep(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
