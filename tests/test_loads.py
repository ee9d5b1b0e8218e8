"""File loaders and writers: header gate, exactly-once imports, exports."""

import glob
import json
import os

from pyspark.sql import functions as F

from lossledger.operators import registry as reg
from lossledger.plans import loads, maps, registry, sanitize
from lossledger.sources import geojson, tables
from tests.conftest import tables_dir

HEADER = ("year,event_date_start,event_date_end,province,municipality,psgc_code,commodity,"
          "disaster_type_raw,disaster_category,disaster_name,area_partially_damaged_ha,"
          "area_totally_damaged_ha,area_total_affected_ha,farmers_affected,volume_loss_mt,"
          "losses_php_production_cost,losses_php_farm_gate,losses_php_grand_total,"
          "sanitation_remarks")


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_import_gates_reorders_and_loads_once(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    # Invented loss files: one in stored order, one with columns reordered,
    # one lacking the grand total column.
    _write(os.path.join(inbox, "a.csv"), "﻿" + HEADER + "\n"
           "2021,2021-12-16,2021-12-17, capiz ,Sapi-an,600401000.0,RICE,Typhoon,Tropical Cyclone,"
           "Odette,1.5,2.5,4.0,10,,100.0,200.0,300.0,ok\n")
    _write(os.path.join(inbox, "b.csv"),
           "municipality,province,year,event_date_start,losses_php_grand_total\n"
           "Altavas,Aklan,2020.0,03/05/2020,1250.5\n")
    _write(os.path.join(inbox, "c.csv"), "year,event_date_start,province,municipality\n"
           "2020,2020-01-01,Aklan,Banga\n")
    out = os.path.join(scratch_dir, "state")
    report = loads.import_loss_csv_files(spark, inbox, out, "strict")
    assert report["files_loaded"] == 2 and report["files_failed"] == 1
    assert report["failed"][next(p for p in report["failed"] if p.endswith("c.csv"))] == \
        ["losses_php_grand_total"]
    rows = {r["municipality"]: r for r in loads.disasters_table(spark, out).collect()}
    assert rows["SAPI-AN"]["province"] == "CAPIZ" and rows["SAPI-AN"]["psgc_code"] == "600401000"
    assert rows["ALTAVAS"]["province"] == "AKLAN" and rows["ALTAVAS"]["year"] == 2020
    assert str(rows["ALTAVAS"]["event_date_start"]) == "2020-03-05"
    assert rows["ALTAVAS"]["losses_php_grand_total"] == 1250.5
    again = loads.import_loss_csv_files(spark, inbox, out, "strict")
    assert again["files_loaded"] == 0
    assert loads.disasters_table(spark, out).count() == 2


def test_error_file_load_replaces_table(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "errors")
    os.makedirs(inbox)
    _write(os.path.join(inbox, "e.csv"), HEADER + ",source_row_number,error_reason\n"
           "2021,2021-12-16,NaT,,X,,RICE,,FLOOD,N,1,2,3,1,,1,2,nan,,5,"
           "Missing essential field (province).\n")
    table = os.path.join(scratch_dir, "quarantine")
    summary, counts = loads.load_error_files(spark, inbox, table)
    assert counts == {"files_loaded": 1, "files_failed": 0}
    row = spark.read.parquet(table).first()
    assert row["province"] == "Unknown" and row["event_date_end"] is None
    assert row["losses_php_grand_total"] == 0.0 and row["source_row_number"] == 5
    assert summary.first()["count"] == 1
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    _write(os.path.join(empty, "x.csv"), "only,other\n1,2\n")
    loads.load_error_files(spark, empty, table)
    assert spark.read.parquet(table).count() == 0


def test_registry_load_replaces_only_present_provinces(spark, scratch_dir):
    table = os.path.join(scratch_dir, "registry")
    path = tables_dir("sf0.01")
    registry.run_registry_load(spark, path, table)
    before = spark.read.parquet(table)
    provinces = [r[0] for r in before.select("province").distinct().collect()]
    assert len(provinces) >= 2
    keep, redo = provinces[0], provinces[1]
    kept_rows = before.where(F.col("province") == keep).count()
    one = spark.createDataFrame([(redo, "NEW TOWN", 5, 1.0)],
                                "province string, municipality string, "
                                "registered_rice_farmers bigint, total_declared_rice_area_ha double")
    reg.write_registry(one, table)
    after = spark.read.parquet(table)
    assert after.where(F.col("province") == keep).count() == kept_rows
    assert [r["municipality"] for r in after.where(F.col("province") == redo).collect()] == ["NEW TOWN"]


def test_boundary_map_export_and_geojson_round_trip(spark, scratch_dir):
    out = os.path.join(scratch_dir, "map")
    paths = maps.export_boundary_map(spark, tables_dir("sf0.001"), out)
    with open(paths["geojson"], encoding="utf-8") as f:
        collection = json.load(f)
    assert collection["type"] == "FeatureCollection"
    features = maps.boundary_map_geojson(spark, tables_dir("sf0.001")).collect()
    assert len(collection["features"]) == len(features)
    for feat in collection["features"][:20]:
        assert feat["type"] == "Feature" and isinstance(feat["geometry"], dict)
        assert set(feat["properties"]) == {"municipality_name", "province_name", "psgc_code",
                                           "total_loss_php", "incident_count"}
    # The written collection reads back as boundary features.
    back = geojson.read_boundary_features(spark, paths["geojson"], "province_name",
                                          "municipality_name", "psgc_code")
    assert back.count() == len(features)


def test_map_file_is_returned_in_place_order(spark, scratch_dir):
    for _ in range(2):  # the second export replaces the first
        content, count = maps.export_boundary_map_file(spark, tables_dir("odd"), scratch_dir).first()
    features = json.loads(content)["features"]
    assert count == len(features) == maps.boundary_map_geojson(spark, tables_dir("odd")).count() > 0
    names = [(f["properties"]["province_name"], f["properties"]["municipality_name"]) for f in features]
    assert names == sorted(names, key=lambda n: [(x is None, x or "") for x in n])
    assert [f for f in os.listdir(scratch_dir) if f.endswith("geojson") and f[0] != "."] == ["municipal_losses.geojson"]


def test_error_rows_are_those_that_fail_validation(spark):
    for folder in ("sf0.001", "odd"):
        got = sanitize.sanitize_error_rows(spark, tables_dir(folder))
        assert got.columns[-2:] == ["source_row_number", "error_reason"]
        failed = sanitize.validate_loss_rows(spark, tables_dir(folder)).where("not is_clean")
        assert (sorted(map(tuple, got.select("source_row_number", "error_reason").collect()))
                == sorted(map(tuple, failed.select("source_row_number", "error_reason").collect())) != [])


def test_empty_feature_collection(spark, scratch_dir):
    from lossledger.sources.sinks import write_feature_collection
    empty = spark.createDataFrame([], "feature string")
    path = write_feature_collection(spark, empty, os.path.join(scratch_dir, "e"))
    with open(path, encoding="utf-8") as f:
        assert json.load(f) == {"type": "FeatureCollection", "features": []}


def test_sanitize_run_writes_both_outputs(spark, scratch_dir):
    out = os.path.join(scratch_dir, "san")
    counts = sanitize.run_sanitize(spark, tables_dir("sf0.001"), out)
    assert counts["loaded"] == counts["clean"] + counts["errors"]
    clean = spark.read.option("header", True).csv(os.path.join(out, "clean"))
    errors = spark.read.option("header", True).csv(os.path.join(out, "errors"))
    assert clean.count() == counts["clean"] and errors.count() == counts["errors"]
    assert "error_reason" in errors.columns and "source_row_number" in errors.columns
    assert glob.glob(os.path.join(out, "clean", "part-*.csv"))


def test_json_records_are_safe(spark):
    import math
    rows = tables.loss_events(spark, tables_dir("odd")).limit(200)
    from lossledger.operators.events import json_safe_records
    df = spark.createDataFrame([(1, float("nan"), float("inf")), (2, 1e7, None)],
                               "report_id long, a double, b double")
    recs = {r["report_id"]: json.loads(r["record"]) for r in json_safe_records(df).collect()}
    assert recs[1] == {"report_id": 1, "a": None, "b": None}
    assert recs[2]["a"] == 1e7 and recs[2]["b"] is None
    for r in json_safe_records(rows).collect():
        rec = json.loads(r["record"])
        assert set(rec) >= {"event_date_start", "loaded_at"}
        assert rec["loaded_at"].endswith("Z")
        assert all(not (isinstance(v, float) and math.isnan(v)) for v in rec.values())


def test_overwrite_mode_replaces_table(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox2")
    os.makedirs(inbox)
    # Invented loss file.
    _write(os.path.join(inbox, "a.csv"), "year,event_date_start,event_date_end,province,municipality,"
           "losses_php_grand_total\n2021,2021-01-01,2021-01-02,Aklan,Banga,5\n")
    out = os.path.join(scratch_dir, "ow")
    loads.import_loss_csv_files(spark, inbox, out, "lenient")
    _write(os.path.join(inbox, "b.csv"), "year,event_date_start,event_date_end,province,municipality,"
           "losses_php_grand_total\n2022,2022-01-01,2022-01-02,Aklan,Altavas,7\n")
    loads.import_loss_csv_files(spark, inbox, out, "lenient", write_mode="overwrite")
    rows = loads.disasters_table(spark, out).collect()
    assert [r["municipality"] for r in rows] == ["ALTAVAS"]
    assert rows[0]["commodity"] == "Unknown" and rows[0]["area_total_affected_ha"] == 0.0


def test_map_summary_from_exported_geojson(spark, scratch_dir):
    path = tables_dir("sf0.001")
    out = os.path.join(scratch_dir, "m")
    exported = maps.export_boundary_map(spark, path, out)
    from_file = maps.map_summary_by_place(spark, path, base_map=exported["geojson"])
    direct = maps.map_summary_by_place(spark, path)
    usable = direct.where(F.col("geometry_geojson").isNotNull() &
                          F.try_parse_json("geometry_geojson").isNotNull())
    assert from_file.count() == usable.count()
    key = ["municipality_name", "province_name", "psgc_code", "incident_count", "farmers_affected"]
    assert sorted(map(tuple, from_file.select(key).collect()), key=str) == \
        sorted(map(tuple, usable.select(key).collect()), key=str)


def test_province_impact_json_export(spark, scratch_dir):
    from lossledger.plans import events
    n = events.export_province_category_impact(spark, tables_dir("sf0.001"),
                                               os.path.join(scratch_dir, "j"))
    assert n == events.province_category_impact(spark, tables_dir("sf0.001")).count()


def test_schema_policies(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox3")
    os.makedirs(inbox)
    # Invented loss files: one with exactly the table's columns, one with an extra column.
    _write(os.path.join(inbox, "full.csv"), HEADER + "\n2021,2021-01-01,2021-01-02,Aklan,Banga,,RICE,"
           "Flood,Flood,N,1,2,3,4,,5,6,7,ok\n")
    _write(os.path.join(inbox, "extra.csv"), "year,event_date_start,province,municipality,"
           "losses_php_grand_total,barangay\n2022,2022-01-01,Aklan,Altavas,9,Poblacion\n")
    exact = loads.import_loss_csv_files(spark, inbox, os.path.join(scratch_dir, "x"), "strict",
                                        schema_policy="exact")
    assert exact["files_loaded"] == 1 and exact["files_failed"] == 1
    out = os.path.join(scratch_dir, "m")
    first_inbox = os.path.join(scratch_dir, "inbox4")
    os.makedirs(first_inbox)
    _write(os.path.join(first_inbox, "a.csv"), HEADER + "\n2020,2020-01-01,2020-01-02,Aklan,Ibajay,,RICE,"
           "Flood,Flood,N,1,2,3,4,,5,6,7,ok\n")
    loads.import_loss_csv_files(spark, first_inbox, out, "strict", schema_policy="merge")
    loads.import_loss_csv_files(spark, inbox, out, "strict", schema_policy="merge")
    merged = {r["municipality"]: r for r in loads.disasters_table(spark, out, merge=True).collect()}
    assert merged["ALTAVAS"]["barangay"] == "Poblacion"
    assert merged["IBAJAY"]["barangay"] is None


def test_inbox_header_edge_cases(spark, scratch_dir):
    from lossledger.sources import inbox as ib
    box = os.path.join(scratch_dir, "edge")
    os.makedirs(box)
    # Invented files: header only; quoted names after a BOM with CRLF endings.
    _write(os.path.join(box, "empty.csv"), "year,event_date_start,event_date_end\n")
    with open(os.path.join(box, "crlf.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('﻿"province","municipality","year","event_date_start","event_date_end",'
                '"losses_php_grand_total"\r\n"Aklan","Banga, Poblacion",2021,2021-02-01,2021-02-03,"1,5"\r\n')
    headers = {os.path.basename(p): h for p, h in ib.file_headers(spark, box).items()}
    assert headers["empty.csv"] == ["year", "event_date_start", "event_date_end"]
    assert headers["crlf.csv"][0] == "province" and headers["crlf.csv"][-1] == "losses_php_grand_total"
    out = os.path.join(scratch_dir, "edge-out")
    report = loads.import_loss_csv_files(spark, box, out, "lenient")
    assert report["files_loaded"] == 2
    rows = loads.disasters_table(spark, out).collect()
    assert len(rows) == 1 and rows[0]["municipality"] == "BANGA, POBLACION"
    assert rows[0]["losses_php_grand_total"] is not None


def test_relayout_keeps_results_and_prunes_years(spark, scratch_dir):
    from lossledger.plans import events, trends
    src = tables_dir("odd")
    out = os.path.join(scratch_dir, "relaid")
    loads.relayout_loss_events(spark, src, out)
    for job in (events.municipality_loss_totals, trends.monthly_province_losses):
        a = sorted(map(tuple, job(spark, src).collect()), key=str)
        b = sorted(map(tuple, job(spark, out).collect()), key=str)
        assert a == b
    filtered = events.filter_loss_events(spark, out, year=2019)
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert filtered.count() == events.filter_loss_events(spark, src, year=2019).count()
