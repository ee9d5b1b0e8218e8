"""Stored dashboard totals, name suggestions and workbook changes on small rows made up for these tests."""

import datetime as dt

import pytest

from lossledger import schemas as S
from lossledger.operators.dashboard import filter_totals
from lossledger.operators.filters import LossFilter
from lossledger.operators.intervals import suggested_disaster_names
from lossledger.operators.registry import registry_workbook_changes
from lossledger.plans import dashboard
from lossledger.sources import tables
from tests.conftest import tables_dir

EVENT = ("report_id long, loaded_at timestamp, province string, disaster_category string, disaster_name string, "
         "event_date_start date, event_date_end date")


def _day(number):
    return number and dt.date(2020, 1, 1) + dt.timedelta(number - 1)


def _suggestions(spark, rows):
    at = dt.datetime(2021, 1, 1)
    events = spark.createDataFrame([(n, at, p, c, name, _day(s), _day(e)) for n, p, c, name, s, e in rows], EVENT)
    return {r.report_id: (r.suggested_name, r.supporting_reports, r.candidates) for r in suggested_disaster_names(events).collect()}


def test_requests_equal_filtered_loss_rows(spark, scratch_dir):
    path = tables_dir("sf0.001")
    dashboard.dashboard_totals(spark, path, scratch_dir + "/totals")
    losses = tables.loss_events(spark, path)
    busiest = losses.where("quarter(event_date_start) = 3").groupBy("province", "commodity", "year").count().orderBy("count", ascending=False).first()
    for wanted in ({}, {"province": busiest.province.lower()}, {"year": busiest.year, "commodity": busiest.commodity, "province": ""},
                   {"province": busiest.province, "commodity": busiest.commodity, "year": busiest.year, "quarter": 3}):
        row = dashboard.dashboard_request(spark, scratch_dir + "/totals", **wanted).first()
        kept = LossFilter(**wanted).apply(losses)
        assert row.reports == kept.count()
        assert row.losses_php_grand_total == pytest.approx(kept.groupBy().sum("losses_php_grand_total").first()[0])
        assert row.municipalities == kept.selectExpr("upper(province)", "upper(municipality)").distinct().count()


def test_requests_read_one_folder_and_refuse_what_is_not_stored(spark, scratch_dir):
    dashboard.dashboard_totals(spark, tables_dir("sf0.001"), scratch_dir + "/totals")
    request = dashboard.dashboard_request(spark, scratch_dir + "/totals", year=2019, quarter=1)
    assert "PartitionFilters: [isnotnull(filters" in request._jdf.queryExecution().executedPlan().toString()
    assert dashboard.dashboard_request(spark, scratch_dir + "/totals", province="nowhere").count() == 0
    for wrong in ({"municipality": "IBAJAY"}, {"quarter": 5}, {"year": 1800}):
        with pytest.raises(ValueError):
            dashboard.dashboard_request(spark, scratch_dir + "/totals", **wrong)


def test_no_reports_no_totals(spark, scratch_dir):
    empty = spark.createDataFrame([], S.LOSS_EVENTS)
    assert filter_totals(empty).count() == 0
    assert suggested_disaster_names(empty).count() == 0


def test_name_of_most_reports_that_share_a_day(spark):
    found = _suggestions(spark, [
        (1, "Capiz", "Typhoon", None, 10, 12),
        (2, " capiz ", "TYPHOON", "Odette", 12, 20), (3, "CAPIZ", "typhoon", " odette", 1, 10), (4, "CAPIZ", "TYPHOON", "Agaton", 11, 11),
        (5, "CAPIZ", "TYPHOON", "Agaton", 13, 14), (6, "CAPIZ", "FLOOD", "Agaton", 11, 11), (7, "AKLAN", "TYPHOON", "Agaton", 11, 11)])
    assert found == {1: ("ODETTE", 2, 2)}


def test_ties_repeats_and_reports_without_usable_dates(spark):
    found = _suggestions(spark, [
        (1, "A", "X", " ", 5, 5), (1, "A", "X", " ", 5, 5), (2, "A", "X", None, None, 5), (3, "A", "X", None, 9, 5), (4, None, "X", None, 5, 5),
        (5, "A", "X", "ZORA", 1, 9), (6, "A", "X", "BETTY", 5, 6), (7, "A", "X", "EARLY", 9, 1), (8, None, "X", "LOST", 5, 5)])
    assert found == {1: ("BETTY", 1, 2), 2: (None, 0, 0), 3: (None, 0, 0), 4: (None, 0, 0)}


def test_changes_of_the_newest_workbook(spark):
    file = "RSBSA {} Rice Farmers {}.xlsx".format
    rows = [(file("Aklan", 2019), "IBAJAY", "999", "9"), (file("Aklan", 2020), "IBAJAY", "10", "5.5"), (file("Aklan", 2020), "IBAJAY", "5", "x"),
            (file("Aklan", 2020), "NABAS", "7", "1"), (file("Aklan", 2020), "BATAN", "1", "1"), (file("aklan", 2021), "IBAJAY", "15", "5.504"),
            (file("aklan", 2021), "BATAN", "1", "1.1"), (file("aklan", 2021), "MAKATO", "n/a", "2"), (file("aklan", 2021), "Village", "3", "3"),
            (file("Capiz", 2020), "PANAY", "3", "3"), (file("Iloilo", 2020), "OTON", "4", "4"), (file("Iloilo", 2021), None, "4", "4")]
    sheet = spark.createDataFrame(rows, "file_name string, municipality_brgy string, rice_farmer_count string, declared_rice_area string")
    found = {(r.province, r.municipality): tuple(r)[2:] for r in registry_workbook_changes(sheet).collect()}
    assert found == {
        ("AKLAN", "IBAJAY"): ("same", 15, 15, 5.5, 5.504), ("AKLAN", "NABAS"): ("removed", 7, None, 1.0, None),
        ("AKLAN", "BATAN"): ("changed", 1, 1, 1.0, 1.1), ("AKLAN", "MAKATO"): ("added", None, 0, None, 2.0),
        ("ILOILO", "OTON"): ("removed", 4, None, 4.0, None)}
