import os

from pyspark.sql import functions as F

import corpus_pipeline
from lossledger.llm.mixing import mix_sources
from tests.conftest import tables_dir


def test_stages_act_on_what_the_one_before_kept(spark):
    tables = tables_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    kept = [docs.count()]
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*docs.columns, "shard"]
    held = result.groupBy("shard").count().collect()
    assert {r.shard for r in held} <= set(range(40)) and len(held) > 20
    assert result.select("doc_id").distinct().count() < kept[0]


def test_filters_drop_what_they_are_for(spark):
    """Made-up documents: copies, a benchmark passage and clean texts."""
    text = lambda seed, n=60: " ".join(f"w{seed}x{k}" for k in range(n))
    rows = [(1, text(1)), (2, text(1)), (3, text(1) + " more"), (4, text(4)), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 4, 5, 6]


def test_rows_with_repeated_or_missing_ids_are_decided_one_by_one(spark, scratch_dir):
    """Made-up documents: ids that repeat, with equal and with other texts, or are missing."""
    text = lambda seed, n=60: " ".join(f"w{seed}x{k}" for k in range(n))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    frame = lambda rows: spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], schema)
    left = lambda docs: sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    docs = frame([(1, text(1)), (1, text(1)), (2, text(1)), (2, text(2)), (None, text(2)), (None, text(3)), (None, text(3))])
    assert left(corpus_pipeline.one_of_each_group(spark, docs, "")) == sorted([(1, text(1)), (2, text(2)), (None, text(3))], key=str)

    spark.createDataFrame([(1, text(1))], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = frame([(1, text(1)), (1, text(2)), (None, text(1)), (None, text(3))])
    assert left(corpus_pipeline.uncontaminated(spark, docs, scratch_dir)) == sorted([(1, text(2)), (None, text(3))], key=str)

    rows = [(None, text(k, 10), "en", "ab"[k % 2], 0) for k in range(40)]
    held = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, schema), "").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in held} == {"a": 13, "b": 26}


def test_other_columns_keep_their_values(spark, scratch_dir):
    """Made-up documents with columns that are named like those that the stages use themselves, and none at all."""
    text = lambda seed, n=60: " ".join(f"w{seed}x{k}" for k in range(n))
    docs = spark.createDataFrame([(k, text(k), "en", "ab"[k % 2], 0) for k in range(20)], "doc_id long, text string, lang string, source string, n_chars long")
    extra = {name: F.concat(F.lit(f"{name} "), "doc_id") for name in ("times", "copy", "score", "row", "_row", "Row_", "id", "shard_", "size", "component_id")}
    docs = docs.withColumns(extra)
    spark.createDataFrame([(k, 1) for k in range(20)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, "none of the documents holds this")], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns[: len(docs.columns)] == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[column] == f"{column} {r.doc_id}" for r in rows for column in extra), name
        assert stage(spark, docs.limit(0), scratch_dir).collect() == [], name


def test_mix_takes_each_document_as_often_as_the_operator_says(spark, scratch_dir):
    """Made-up documents: odd white space, no text, no source, ids that repeat within a length."""
    texts = ["a b", "a\u00a0b c", "\x1ca \x85\tb\x0bc", "", None, " \n", "é ü\r\nx", "\x00 a b c d"]
    rows = [(k // 9 if k % 3 else None, texts[k % 8], "en", ["a", "b", None][k % 5 % 3], k) for k in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    sizes = lambda found: sorted(((r.source, r.size, r.n) for r in found.collect()), key=str)
    want = mix_sources(docs.selectExpr("struct(n_chars, source) as doc_id", "text", "source")).selectExpr("doc_id.source", "size", "times")
    want = want.groupBy("source", "size").agg(F.sum("times").alias("n")).where("n > 0")
    kept = corpus_pipeline.mixed_sources(spark, docs, "")
    got = kept.withColumn("size", F.size(F.expr(r"regexp_extract_all(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+', 0)"))).groupBy("source", "size").agg(F.count("*").alias("n"))
    assert sizes(got) == sizes(want)


def test_stages_make_no_copy_of_stored_documents(spark, scratch_dir, monkeypatch):
    """Intermediate tables hold keys and numbers, not the texts."""
    kept, keep = [], corpus_pipeline.Workspace.keep
    monkeypatch.setattr(corpus_pipeline.Workspace, "keep", lambda self, table, name: kept.append(table.columns) or keep(self, table, name))
    spark.createDataFrame([(k % 7, f"w{k % 5} x y z {k % 5}", "en", "s", 0) for k in range(40)],
                          "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{scratch_dir}/docs")
    spark.createDataFrame([(1, "none of the documents holds this")], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    assert corpus_pipeline.one_of_each_group(spark, docs, scratch_dir).count() == 5
    assert corpus_pipeline.uncontaminated(spark, docs, scratch_dir).count() == 40
    assert corpus_pipeline.mixed_sources(spark, docs, scratch_dir).count() == 40
    assert kept and not any("text" in columns for columns in kept)
