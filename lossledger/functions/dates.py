"""Free-text event date ranges turned into start date, end date and a remark.

The text is cut into tokens (words, numbers, signs) and each token gets a
letter for its kind; the letters in a row are the text's shape.  The first
rule whose shape fits decides:

  no text and no native date              -> NULL, NULL, NULL
  a native spreadsheet date               -> that day
  'Month D, YYYY' and 'Month D-D, YYYY'   -> that day, or both days
  'Month-Month YYYY' (text may follow)    -> 1st of month 1 .. last of month 2
  'Month YYYY'                            -> the whole month
  'YYYY-MM-DD[ HH:MM:SS]' (valid)         -> that day
  anything else                           -> a range from what stands before the
      first '-' or 'to' to what stands after the last, each side 'Month D' or
      'Month' (day assumed); a bare number ends in the start's month, and years
      come from the text or else from the sheet's year column

A year in the text more than one away from the sheet's year nulls both dates
with a remark.  Month names are full English names in any case; a date that
cannot exist within a rule yields three NULLs and does not fall through.
'October 2012' is the whole month (the 'to' inside 'October' is no range), and
'February 29' is read in its real year, so leap days survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions.text import _col, strip_ws

# Full English month names accepted in date text, in calendar order.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]

REMARK_NATIVE = "Parsed from a native Excel date format."
REMARK_SINGLE = "Parsed as a single day event."
REMARK_DAY_RANGE = "Parsed from 'Month Day-Day, Year' format."
REMARK_MONTH_RANGE = "Parsed from month-only range; assumed full month coverage."
REMARK_MONTH = "Parsed from month-only value; assumed full month."
REMARK_TIMESTAMP = "Parsed from a standard timestamp format."
REMARK_STANDARD = "Parsed as a standard date range."
REMARK_START_ASSUMED = "Start date assumed as 1st of month."
REMARK_SAME_MONTH = "Parsed as a date range within the same month."
REMARK_END_ASSUMED = "End date assumed as last day of month."
ERR_NO_YEAR = "Missing Year column value and could not extract year from date string."
ERR_START_MONTH = "Invalid start month name"
ERR_END_MONTH = "Invalid end month name"
ERR_AMBIGUOUS = "Ambiguous range (Month to Day)"



def month_number(name: Column) -> Column:
    """1-12 for a lower-case English month name, else NULL."""
    return F.nullif(F.array_position(F.lit(MONTH_NAMES), name), F.lit(0)).cast("int")


def make_date(year: Column, month: Column, day: Column | int) -> Column:
    """The date, or NULL when it does not exist (never an error)."""
    day, zero = F.lit(day) if isinstance(day, int) else day, F.lit(0)
    return F.when(year.between(1, 9999), F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"))


def _kind(token: Column) -> Column:
    """m month, w other word, y four digits, d one or two, n more or three; signs stand for themselves."""
    return (F.when(token.isin(MONTH_NAMES), "m").when(token.rlike("^[a-z]"), F.when(token == "to", "t").otherwise("w"))
            .when(token.rlike("^[0-9]"), F.when(F.length(token) == 4, "y").when(F.length(token) < 3, "d").otherwise("n"))
            .otherwise(token))


def _side(tokens: Column) -> Column:
    """One side of a range: its year if it has one, and its other tokens."""
    is_year = lambda token: F.length(token).eqNullSafe(4) & token.rlike("^[0-9]")
    named = F.filter(tokens, is_year)
    rest = F.filter(tokens, lambda token, at: ~is_year(token) & ~((token == ",") & F.coalesce(is_year(F.get(tokens, at + 1)), F.lit(False))))
    return F.struct(F.get(named, F.lit(0)).try_cast("int").alias("year"), rest.alias("rest"))


def _outcome(start: Column | None, end: Column | None, remark: Column | str | None) -> Column:
    date = lambda value: (F.lit(None) if value is None else value).cast("date")
    remark = remark if isinstance(remark, Column) else F.lit(remark)
    return F.struct(date(start).alias("start"), date(end).alias("end"), remark.cast("string").alias("remark"))


def _checked(found: Column, sheet_year: Column, outcome: Column, what: str = "Year in date string", shown: Column | None = None) -> Column:
    """``outcome``, or the remark that the year found is too far from the sheet's."""
    shown = found if shown is None else shown
    remark = F.concat(F.lit(f"{what} ("), shown.cast("string"), F.lit(") differs significantly from Year column ("),
                      sheet_year.cast("string"), F.lit(")."))
    return F.when(F.abs(found - sheet_year) > 1, _outcome(None, None, remark)).otherwise(outcome)


def with_event_dates(df: DataFrame, text: str = "date_range_str", native: str = "native_date",
                     year: str = "_year_number", out_prefix: str = "event_date") -> DataFrame:
    """Add ``{prefix}_start``, ``{prefix}_end`` and ``sanitation_remarks``.

    ``year`` names an integer column holding the sheet's year (NULL if
    missing).  Each step's values are staged in one struct column, so that
    later steps read them instead of computing them again.
    """
    nothing = _outcome(None, None, None)
    sheet, native_day = F.col(year), F.col(native)
    staged = df.withColumn("_text", F.lower(strip_ws(_col(text))))
    staged = staged.withColumn("_tokens", F.regexp_extract_all("_text", F.lit("([a-z]+|[0-9]+|[^\\s])"), F.lit(1)))
    staged = staged.withColumn("_shape", F.array_join(F.transform("_tokens", _kind), ""))
    token, shape = (lambda at: F.get("_tokens", F.lit(at))), F.col("_shape")
    number = lambda at: token(at).try_cast("int")

    # Dates of the rules with a fixed shape.
    days, months = shape.rlike("^[mw]d(-d)?,y$"), shape.rlike("^[a-z]-[a-z]y") & ~F.col("_text").rlike("^\\w+(\\s+-|-\\s)")
    ranged = F.length(shape) == 6
    days_year = F.when(ranged, number(5)).otherwise(number(3))
    stamp = F.when(shape.rlike("^y-d-d(d:d:d)?$"), F.coalesce(
        F.try_to_date("_text", "yyyy-MM-dd"), F.try_to_date(F.regexp_replace("_text", "\\s+", " "), "yyyy-MM-dd HH:mm:ss")))
    staged = staged.withColumn("_fixed", F.struct(
        days_year.alias("days_year"), make_date(days_year, month_number(token(0)), number(1)).alias("day"),
        F.when(ranged, make_date(days_year, month_number(token(0)), number(3))).alias("last_day"),
        make_date(number(3), month_number(token(0)), 1).alias("first_month"),
        F.last_day(make_date(number(3), month_number(token(2)), 1)).alias("last_month"),
        make_date(number(1), month_number(token(0)), 1).alias("month"), stamp.alias("stamp")))
    fixed = F.col("_fixed")

    # Both sides of any other range.
    size = F.size("_tokens")
    cut = F.array_position(F.transform("_tokens", lambda x: x.isin("-", "to")), F.lit(True)).cast("int")
    back = F.array_position(F.reverse(F.transform("_tokens", lambda x: x.isin("-", "to"))), F.lit(True)).cast("int")
    staged = staged.withColumn("_sides", F.struct(
        (cut == 0).alias("one"), _side(F.when(cut == 0, F.col("_tokens")).otherwise(F.slice("_tokens", F.lit(1), F.greatest(cut - 1, F.lit(0))))).alias("a"),
        _side(F.when(cut == 0, F.col("_tokens")).otherwise(F.slice("_tokens", size - back + 2, F.greatest(back - 1, F.lit(0))))).alias("b"),
        F.coalesce(sheet, F.substring(F.get(F.filter("_tokens", lambda x: x.rlike("^[0-9]{4}")), F.lit(0)), 1, 4).try_cast("int")).alias("year")))
    sides = F.col("_sides")
    a, b, near = sides["a"], sides["b"], sides["year"]

    def read(side: Column, in_year: Column) -> tuple[Column, Column]:
        """The day of 'Month D', and the first day of 'Month'."""
        rest = side["rest"]
        month = month_number(F.get(rest, F.lit(0)))
        return (F.when(F.size(rest) == 2, make_date(in_year, month, F.get(rest, F.lit(1)).try_cast("int"))),
                F.when(F.size(rest) == 1, make_date(in_year, month, 1)))

    start_year = F.coalesce(a["year"], near)
    (start_day, start_month), (end_day, end_month) = read(a, start_year), read(b, F.coalesce(b["year"], start_year))
    bare = ~sides["one"] & (F.size(b["rest"]) == 1) & F.get(b["rest"], F.lit(0)).rlike("^[0-9]")
    in_month = make_date(F.year(start_day), F.month(start_day), F.get(b["rest"], F.lit(0)).try_cast("int"))
    start = F.coalesce(start_day, start_month)
    staged = staged.withColumn("_range", F.struct(
        start.alias("start"), bare.alias("bare"),
        F.when(sides["one"], start).when(bare, in_month).otherwise(F.coalesce(end_day, F.last_day(end_month))).alias("end"),
        F.concat_ws(" ", F.when(start_day.isNull(), REMARK_START_ASSUMED),
                    F.when(sides["one"], F.when(start_day.isNotNull(), REMARK_SINGLE)).when(bare, REMARK_SAME_MONTH)
                    .when(end_day.isNull(), REMARK_END_ASSUMED)).alias("notes")))
    found = F.col("_range")
    span = F.concat(F.year(found["start"]).cast("string"), F.lit("-"), F.year(found["end"]).cast("string"))
    off = F.when(F.abs(F.year(found["start"]) - near) > 1, F.year(found["start"])).otherwise(F.year(found["end"]))
    free = (F.when(near.isNull(), _outcome(None, None, ERR_NO_YEAR))
            .when(found["start"].isNull(), _outcome(None, None, ERR_START_MONTH))
            .when(found["end"].isNull(), F.when(found["bare"], _outcome(None, None, ERR_AMBIGUOUS)).otherwise(_outcome(None, None, ERR_END_MONTH)))
            .otherwise(_checked(off, near, _outcome(found["start"], found["end"], F.when(found["notes"] == "", REMARK_STANDARD).otherwise(found["notes"])), shown=span)))

    last_day = F.when(ranged, fixed["last_day"]).otherwise(fixed["day"])
    result = (F.when(native_day.isNotNull(), _checked(F.year(native_day), sheet, _outcome(native_day, native_day, REMARK_NATIVE), "Year in Excel date"))
              .when(F.col("_text").isNull(), nothing)
              .when(days, F.when(fixed["day"].isNull() | last_day.isNull(), nothing).otherwise(_checked(
                  fixed["days_year"], sheet, _outcome(fixed["day"], last_day, F.when(ranged, REMARK_DAY_RANGE).otherwise(REMARK_SINGLE)))))
              .when(months, _checked(number(3), sheet, F.when(fixed["first_month"].isNull() | fixed["last_month"].isNull(), nothing).otherwise(
                  _outcome(fixed["first_month"], fixed["last_month"], REMARK_MONTH_RANGE))))
              .when(shape.rlike("^[a-z]y$"), _checked(number(1), sheet, F.when(fixed["month"].isNull(), nothing).otherwise(
                  _outcome(fixed["month"], F.last_day(fixed["month"]), REMARK_MONTH))))
              .when(fixed["stamp"].isNotNull(), _checked(F.year(fixed["stamp"]), sheet, _outcome(fixed["stamp"], fixed["stamp"], REMARK_TIMESTAMP)))
              .otherwise(free))
    return staged.withColumn("_dates", result).withColumns({
        f"{out_prefix}_start": F.col("_dates.start"), f"{out_prefix}_end": F.col("_dates.end"),
        "sanitation_remarks": F.col("_dates.remark"),
    }).drop("_text", "_tokens", "_shape", "_fixed", "_sides", "_range", "_dates")
