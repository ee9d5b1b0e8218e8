"""Streaming and import jobs: SQL checks, batch independence and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from lossledger.plans import streams
from lossledger.streaming import jobs
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    (streams.stream_province_totals, streams.STREAM_PROVINCE_TOTALS_SQL),
    (streams.stream_weekly_event_losses, streams.STREAM_WEEKLY_EVENT_LOSSES_SQL),
    (streams.stream_dedup_reports, streams.STREAM_DEDUP_REPORTS_SQL),
    (streams.stream_file_load_audit, streams.STREAM_FILE_LOAD_AUDIT_SQL),
    (streams.stream_quarantine_reasons, streams.STREAM_QUARANTINE_REASONS_SQL),
    (streams.import_loss_files_strict, streams.IMPORT_LOSS_FILES_STRICT_SQL),
    (streams.import_loss_files_lenient, streams.IMPORT_LOSS_FILES_LENIENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, job, sql, folder):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), sql, path)


@pytest.fixture(scope="module")
def split_inbox(spark, tmp_path_factory):
    """The sf0.001 loss rows written as an inbox of many files in load order."""
    inbox = str(tmp_path_factory.mktemp("inbox"))
    events = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "loss_events.parquet"))
    loads = [r[0] for r in events.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    cut = loads[len(loads) // 3], loads[2 * len(loads) // 3]
    parts = [events.where(F.col("loaded_at") < cut[0]),
             events.where((F.col("loaded_at") >= cut[0]) & (F.col("loaded_at") < cut[1])),
             events.where(F.col("loaded_at") >= cut[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(inbox, f"part{i}"))
        files = [f for f in os.listdir(os.path.join(inbox, f"part{i}")) if f.endswith(".parquet")]
        for f in files:
            os.replace(os.path.join(inbox, f"part{i}", f), os.path.join(inbox, f"load{i}.parquet"))
            os.utime(os.path.join(inbox, f"load{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return inbox


@pytest.mark.parametrize("run,result", [
    (jobs.province_totals_job, jobs.province_totals_result),
    (jobs.weekly_event_losses_job, jobs.weekly_event_losses_result),
    (jobs.dedup_reports_job, jobs.dedup_reports_result),
    (jobs.file_load_audit_job, jobs.file_load_audit_result),
], ids=["province", "weekly", "dedup", "audit"])
def test_batch_boundaries_do_not_matter(spark, split_inbox, scratch_dir, run, result):
    one_batch = result(spark, run(spark, tables_dir("sf0.001"), os.path.join(scratch_dir, "a"),
                                  glob="loss_events.parquet"))
    out = os.path.join(scratch_dir, "b")
    many = result(spark, run(spark, split_inbox, out, glob="load*.parquet", max_files=1))
    assert sorted(map(tuple, one_batch.collect()), key=str) == \
        sorted(map(tuple, many.collect()), key=str)
    # Running again on the same inbox and checkpoint adds nothing.
    again = result(spark, run(spark, split_inbox, out, glob="load*.parquet", max_files=1))
    assert again.count() == many.count()
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_import_replay_adds_nothing(spark, split_inbox, scratch_dir):
    out = os.path.join(scratch_dir, "imp")
    jobs.import_job(spark, split_inbox, out, "strict", glob="load*.parquet", max_files=1)
    first = jobs.import_counts(spark, out)
    jobs.import_job(spark, split_inbox, out, "strict", glob="load*.parquet", max_files=1)
    assert jobs.import_counts(spark, out) == first
