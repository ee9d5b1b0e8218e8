"""Literal cases of the free-text date-range rules (texts made up for the test)."""

import datetime as dt

import pytest

from lossledger.functions.dates import with_event_dates

D = dt.date
CASES = [
    # text, native date, sheet year, start, end, remark
    (None, D(2020, 3, 5), 2020, D(2020, 3, 5), D(2020, 3, 5), "Parsed from a native Excel date format."),
    (None, D(2020, 3, 5), 2016, None, None,
     "Year in Excel date (2020) differs significantly from Year column (2016)."),
    ("November 8, 2013", None, 2013, D(2013, 11, 8), D(2013, 11, 8), "Parsed as a single day event."),
    ("December 16-17, 2021", None, 2021, D(2021, 12, 16), D(2021, 12, 17),
     "Parsed from 'Month Day-Day, Year' format."),
    ("July-August 2021", None, 2021, D(2021, 7, 1), D(2021, 8, 31),
     "Parsed from month-only range; assumed full month coverage."),
    ("December-January 2021", None, 2021, D(2021, 12, 1), D(2021, 1, 31),
     "Parsed from month-only range; assumed full month coverage."),
    ("February 2020", None, 2020, D(2020, 2, 1), D(2020, 2, 29),
     "Parsed from month-only value; assumed full month."),
    ("October 2012", None, 2012, D(2012, 10, 1), D(2012, 10, 31),
     "Parsed from month-only value; assumed full month."),
    ("2019-12-25 00:00:00", None, 2019, D(2019, 12, 25), D(2019, 12, 25),
     "Parsed from a standard timestamp format."),
    ("June 3-5", None, 2018, D(2018, 6, 3), D(2018, 6, 5),
     "Parsed as a date range within the same month."),
    ("March to May", None, 2016, D(2016, 3, 1), D(2016, 5, 31),
     "Start date assumed as 1st of month. End date assumed as last day of month."),
    ("December 28 - January 3, 2020", None, 2019, D(2019, 12, 28), D(2020, 1, 3),
     "Parsed as a standard date range."),
    ("June - 15", None, 2018, None, None, "Ambiguous range (Month to Day)"),
    ("February 29", None, 2020, D(2020, 2, 29), D(2020, 2, 29), "Parsed as a single day event."),
    ("Nov 8, 2013", None, 2013, None, None, None),
    ("November 8, 2013", None, 2016, None, None,
     "Year in date string (2013) differs significantly from Year column (2016)."),
    (None, None, 2010, None, None, None),
    ("TBA", None, None, None, None,
     "Missing Year column value and could not extract year from date string."),
    ("various dates", None, 2019, None, None, "Invalid start month name"),
    ("March 3 - Foo", None, 2019, None, None, "Invalid end month name"),
    ("  March 3-5, 2019  ", None, None, D(2019, 3, 3), D(2019, 3, 5),
     "Parsed from 'Month Day-Day, Year' format."),
    ("march 3 to april 2, 2019", None, 2019, D(2019, 3, 3), D(2019, 4, 2),
     "Parsed as a standard date range."),
    ("January 5 - 2030", None, 2019, None, None, "Invalid end month name"),
    ("2019-02-30", None, 2019, None, None, "Invalid start month name"),
    ("September 31, 2020", None, 2020, None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0], c[1], c[2]) for i, c in enumerate(CASES)],
                               "i int, t string, nd date, y int")
    out = with_event_dates(df, "t", "nd", "y").orderBy("i").collect()
    return {r["i"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[str(c[0]) for c in CASES])
def test_date_rule(parsed, i):
    _, _, _, start, end, remark = CASES[i]
    row = parsed[i]
    assert (row["event_date_start"], row["event_date_end"], row["sanitation_remarks"]) == \
        (start, end, remark)
