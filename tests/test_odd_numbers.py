"""Cells that no column can hold, small fractions and limits (values made up for the test)."""

import datetime as dt

import pytest

from lossledger import schemas as S
from lossledger.functions.measures import exact_sum
from lossledger.operators.filters import check_limit
from lossledger.operators.quarantine import quarantine_rows
from lossledger.sources.sinks import write_csv
from lossledger.sources.workbooks import _plain_number


def test_small_fractions_count(spark):
    total = spark.createDataFrame([(0.004,), (0.004,), (1.125,)], "a double").agg(exact_sum("a")).first()[0]
    assert total == pytest.approx(1.133)
    assert _plain_number("5E-3") == "0.005" and _plain_number("12.5") == "12.5"


def test_limit_outside_its_range_is_an_error():
    assert check_limit(None, 10, 50) == 10 and check_limit(50, 10, 50) == 50
    for limit in (0, 51):
        with pytest.raises(ValueError):
            check_limit(limit, 10, 50)


def test_csv_text_with_quotes_reads_back(spark, scratch_dir):
    rows = [('Storm "Ana", north', dt.date(2020, 1, 2)), ('"', None), ("a,b", None)]
    write_csv(spark.createDataFrame(rows, "name string, day date"), f"{scratch_dir}/out")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{scratch_dir}/out")
    assert sorted(r.name for r in back.collect()) == sorted(r[0] for r in rows)
