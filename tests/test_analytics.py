"""Checks of the approximate, graph and sampling jobs against brute force."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from lossledger.operators import stats
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "odd"]
UPPER_STRIP = "upper(trim(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')))"


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_storm = {}
    for node, storm in pairs:
        find(node)
        if storm is not None:
            by_storm.setdefault(storm, []).append(node)
    for nodes in by_storm.values():
        for other in nodes[1:]:
            parent[find(other)] = find(nodes[0])
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _made_up_losses(spark, rows):
    """Loss rows invented for a test: (province, municipality, year, commodity, loss)."""
    import datetime as dt
    from lossledger import schemas as S
    full = []
    for i, (p, m, y, c, loss) in enumerate(rows):
        rec = {f: None for f in S.LOSS_EVENT_COLUMNS}
        rec.update(report_id=i, source_file="made-up.csv", loaded_at=dt.datetime(2026, 1, 1),
                   province=p, municipality=m, event_date_start=dt.date(y, 6, 1),
                   event_date_end=dt.date(y, 6, 2), commodity=c, losses_php_grand_total=loss,
                   disaster_category="FLOOD", year=y)
        full.append(tuple(rec[f] for f in S.LOSS_EVENT_COLUMNS))
    return spark.createDataFrame(full, S.LOSS_EVENTS)


def test_forecast_is_exact_on_a_linear_history(spark):
    from lossledger.operators import stats
    rows = [("A", "X", 2010 + k, "RICE", 1000.0 + 100.0 * k) for k in range(6)]
    rows += [("B", "Y", 2020, "RICE", 50.0)]
    out = {r["province"]: r for r in stats.province_loss_forecast(_made_up_losses(spark, rows)).collect()}
    assert out["A"]["forecast_year"] == 2016 and abs(out["A"]["forecast_loss"] - 1600.0) < 1e-6
    assert out["B"]["method"] == "mean" and out["B"]["forecast_loss"] == 50.0


def test_json_records_round_trip(spark):
    import json

    from lossledger.plans import events
    path = tables_dir("odd")
    recs = events.json_safe_event_records(spark, path).collect()
    rows = {}
    for r in events.tables.loss_events(spark, path).collect():
        rows.setdefault(r["report_id"], []).append(r)
    assert len(recs) == sum(len(v) for v in rows.values())
    for rec in recs[:500]:
        parsed = json.loads(rec["record"])
        candidates = rows[rec["report_id"]]
        assert any(
            parsed["municipality"] == c["municipality"]
            and parsed["losses_php_grand_total"] == c["losses_php_grand_total"]
            and parsed["event_date_start"] == (c["event_date_start"].isoformat()
                                               if c["event_date_start"] else None)
            and parsed["loaded_at"].startswith(c["loaded_at"].strftime("%Y-%m-%dT%H:%M:%S"))
            for c in candidates)


def test_storm_groups_on_a_long_chain(spark):
    from lossledger import schemas as S
    from lossledger.operators import graph
    import datetime as dt
    # Made-up chain: storm k hits place k and place k+1, so all 41 places form one group,
    # plus one place hit only by an unnamed report.
    recs = []
    for k in range(40):
        for place in (k, k + 1):
            rec = {f: None for f in S.LOSS_EVENT_COLUMNS}
            rec.update(report_id=len(recs), source_file="made-up.csv",
                       loaded_at=dt.datetime(2026, 1, 1), province="P",
                       municipality=f"M{40 - place:02d}", disaster_name=f"S{k}")
            recs.append(tuple(rec[f] for f in S.LOSS_EVENT_COLUMNS))
    lone = {f: None for f in S.LOSS_EVENT_COLUMNS}
    lone.update(report_id=999, source_file="made-up.csv", loaded_at=dt.datetime(2026, 1, 1),
                province="Q", municipality="ALONE")
    recs.append(tuple(lone[f] for f in S.LOSS_EVENT_COLUMNS))
    out = {(r["province"], r["municipality"]): (r["group_id"], r["group_size"])
           for r in graph.storm_linked_groups(spark.createDataFrame(recs, S.LOSS_EVENTS)).collect()}
    assert out[("Q", "ALONE")] == ("Q|ALONE", 1)
    assert {v for k, v in out.items() if k[0] == "P"} == {("P|M00", 41)}


def test_anomaly_scores_with_tied_and_odd_values(spark):
    """A third of one commodity's rows share a value; another has negative losses and an even count."""
    losses = {"Rice": [100.0] * 40 + [float(k) for k in range(60)] + [99.5, 1e7],
              "Corn": [-5.0, -1.0, 0.0, 0.004, 2.0, 3.0, 5.0, 900.0], "Same": [7.0] * 9 + [8.0], "One": [3.0]}
    rows = [(k, name, x) for name, values in losses.items() for k, x in enumerate(values)] + [(1, None, 5.0), (2, "Rice", None)]
    events = spark.createDataFrame(rows, "report_id long, commodity string, losses_php_grand_total double").withColumn(
        "loaded_at", F.lit("2020-01-01").cast("timestamp"))
    expected = []
    for name, values in losses.items():
        middle = statistics.median(values)
        spread = statistics.median(abs(x - middle) for x in values)
        expected += [(k, name, x) for k, x in enumerate(values) if spread and abs(x - middle) / (1.4826 * spread) > 3.5]
    got = stats.loss_anomaly_scores(events)
    assert sorted((r.report_id, r.commodity, r.losses_php_grand_total) for r in got.collect()) == sorted(expected)
    assert expected and "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
