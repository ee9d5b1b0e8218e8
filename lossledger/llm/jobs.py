"""Runnable jobs for training-data corpora: `job(spark, tables_dir)` over whole tables.

Each job reads the tables that it names from `tables_dir` and applies one operator of
this package with the settings used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.llm.decontamination import benchmark_overlap
from lossledger.llm.embedding_dedup import near_duplicate_vectors
from lossledger.llm.licenses import license_notices
from lossledger.llm.line_dedup import repeated_lines
from lossledger.llm.merkle_manifest import folded
from lossledger.llm.mixing import mix_sources
from lossledger.llm.ngram_join import ngram_jaccard_groups
from lossledger.llm.page_text import main_text
from lossledger.llm.quality import quality_scores
from lossledger.llm.sharding import balanced_shards
from lossledger.llm.storage import Workspace
from lossledger.llm.token_counts import count_tokens
from lossledger.llm.web_archives import read_packages, write_packages


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and each document's links."""
    return ngram_jaccard_groups(table(spark, tables_dir, "documents"), count_links=True)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources by weight."""
    return mix_sources(table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "times")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of which at least a twentieth stands in benchmark items."""
    found = benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 shards of nearly equal bytes; equal texts share a shard."""
    return balanced_shards(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, tables_dir, "documents"), file).withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more; the smallest id of a group is kept."""
    found = near_duplicate_vectors(table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, up to two edits."""
    return repeated_lines(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and where."""
    found = license_notices(table(spark, tables_dir, "documents"))
    exact = F.filter("found", lambda m: m["exact"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    places = F.transform(exact, lambda m: m["word"])
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(exact).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, by a model that never saw the labels of a third of all ids."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    scores = quality_scores(table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page as plain text."""
    return main_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as before, -r.period as shorter)))")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archives all web pages, in `out_dir` or a new folder, and lists the records found there."""
    path = out_dir or f"{Workspace(spark, 'page-archives').root}/packages"
    write_packages(table(spark, tables_dir, "pages"), path)
    found = read_packages(spark, path, payloads=False)
    return found.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"), "error")


def checked_proofs(found: DataFrame, claimed: str) -> DataFrame:
    """A manifest's rows with a digest of each proof, and whether the row digest `claimed` leads to the root."""
    beside = F.transform("siblings", lambda s: F.concat(s["before"], s["after"]))
    found = found.withColumn("folded_root", folded(claimed, "siblings"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
