"""Token counts of documents, with a cache of counts by content and tokenizer version."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.storage import Workspace
from lossledger.llm.words import slices

CACHE = "digest binary, n_tokens long, tokenizer string"

#: Repeated and cached contents are marked by a hash of so many values, the most rows that are broadcast.
SLOTS = 1 << 20


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds up the tokens of every text; only contents that the cache lacks are encoded, once each.

    `tokenizer_file` is a tokenizer in JSON form, read by this process alone.  `cache_dir`
    holds the counts of earlier runs by the MD5 digest of the text and the SHA-256 digest of
    the tokenizer, so another version never sees them; new counts are appended.  Without it
    the run starts with an empty cache.  A run that is stopped appends nothing or whole
    counts, and contents that two runs append at once count once.

    Returns one row per row of `docs`: `id_col`, n_bytes (UTF-8) and n_tokens, without
    begin, end or other added tokens.  Null counts as the empty text, which has no tokens.
    """
    spark, space = docs.sparkSession, Workspace(docs.sparkSession, "token-counts")
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    version, cache_dir = hashlib.sha256(model).hexdigest(), cache_dir or f"{space.root}/cache"
    text = F.coalesce(F.col(text_col), F.lit(""))
    # No tokenizer-independent rewriting of a text keeps its count, so the content is digested as it is.
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
    seen = space.keep(texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "seen")
    stored = _stored(docs, cache_dir, version)

    # A text whose slot is not marked is new and has no copy, so it is encoded where it lies.
    # Only texts that may repeat another or be in the cache move, one of each content per task.
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS)).cast("int").alias("slot")
    repeated = seen.groupBy("digest").count().where("count > 1").select("digest")
    slots = F.broadcast(repeated.union(seen.select("digest").join(stored, "digest", "left_semi")).select(slot).distinct())
    placed = texts.select("digest", "text", slot)
    shared = placed.join(slots, "slot", "left_semi").dropDuplicates(["digest"]).join(stored, "digest", "left_anti")
    missing = placed.join(slots, "slot", "left_anti").unionByName(shared)
    new = missing.select("digest", "text").mapInArrow(
        partial(_encode, model=spark.sparkContext.broadcast(model.decode())), "digest binary, n_tokens long")
    new.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    counts = _stored(docs, cache_dir, version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return seen.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def _stored(docs: DataFrame, cache_dir: str, version: str) -> DataFrame:
    try:
        cache = docs.sparkSession.read.schema(CACHE).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = docs.sparkSession.createDataFrame([], CACHE)
    return cache.where(F.col("tokenizer") == version).select("digest", "n_tokens")


def _encode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for batch in batches:
        texts, counts = batch.column("text"), []
        for low, high in slices(texts):
            encoded = tokenizer.encode_batch_fast(texts.slice(low, high - low).to_pylist(), add_special_tokens=False)
            counts += [len(x.ids) for x in encoded]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
