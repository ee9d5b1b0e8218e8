"""Streams and imports give the same rows however the inbox stores them."""

import os

import pytest

from lossledger.plans import loads, streams
from lossledger.plans.streams import _inbox
from lossledger.streaming import jobs
from tests.conftest import tables_dir

LOSS_JOBS = {
    "province_totals": (jobs.province_totals_job, jobs.province_totals_result, {}),
    "weekly": (jobs.weekly_event_losses_job, jobs.weekly_event_losses_result, {}),
    "dedup": (jobs.dedup_reports_job, lambda s, out: jobs.dedup_reports_result(s, out).select("report_id", "loaded_at"), {}),
    "audit": (jobs.file_load_audit_job, jobs.file_load_audit_result, {}),
    "strict": (jobs.import_job, jobs.import_result, {"mode": "strict"}),
    "lenient": (jobs.import_job, jobs.import_result, {"mode": "lenient"}),
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """The loss table as a folder of part files that cut loads in two, and relaid by year."""
    root = str(tmp_path_factory.mktemp("stored"))
    events = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "loss_events.parquet"))
    rows = events.orderBy("loaded_at", "report_id").collect()
    cuts = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
    assert any(rows[c - 1].loaded_at == rows[c].loaded_at for c in cuts[1:3])
    for low, high in zip(cuts, cuts[1:]):
        part = spark.createDataFrame(rows[low:high], events.schema)
        part.coalesce(1).write.mode("append").parquet(f"{root}/parts/loss_events.parquet")
    loads.relayout_loss_events(spark, tables_dir("sf0.001"), f"{root}/relaid")
    return root


@pytest.mark.parametrize("name", LOSS_JOBS)
def test_loss_jobs(spark, stored, scratch_dir, name):
    job, result, options = LOSS_JOBS[name]
    found = []
    for at, (tables, most) in enumerate([(tables_dir("sf0.001"), None), (f"{stored}/parts", 1), (f"{stored}/relaid", None)]):
        folder, glob = _inbox(spark, tables, "loss_events")
        out = job(spark, folder, f"{scratch_dir}/{name}-{at}", glob=glob, max_files=most, **options)
        found.append(sorted(map(str, result(spark, out).collect())))
    assert found[0] and found[0] == found[1] == found[2]


def test_rejection_reasons(spark, scratch_dir):
    rows = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "rejected_rows.parquet"))
    rows.repartition(3).write.parquet(f"{scratch_dir}/t/rejected_rows.parquet")
    found = []
    for at, tables in enumerate([tables_dir("sf0.001"), f"{scratch_dir}/t"]):
        folder, glob = _inbox(spark, tables, "rejected_rows")
        out = jobs.quarantine_reasons_job(spark, folder, f"{scratch_dir}/reasons-{at}", glob=glob, max_files=1)
        found.append(sorted(map(str, jobs.quarantine_reasons_result(spark, out).collect())))
    assert found[0] and found[0] == found[1]
    assert streams.stream_quarantine_reasons(spark, f"{scratch_dir}/t").count() == len(found[0])
