"""Parsing of hand-typed numeric cells without Python UDFs.

Spark's casts accept 'nan', 'inf' and '1d' and reject '2020.0' as an integer,
so each parser first checks the text against an explicit pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossledger.functions.text import _col, strip_ws

# Optional sign, digits, optional fraction ('12', '-5', '3.25', '.5', '7.').
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Whole number, optionally written with a '.0' fraction ('2019', '2019.0').
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def plain_decimal(c: Column | str) -> Column:
    """The value of a plain decimal text (after stripping), else NULL."""
    v = strip_ws(_col(c))
    return F.when(v.rlike(PLAIN_DECIMAL), v.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """The value of a whole-number text such as '2019' or '2019.0', else NULL."""
    v = strip_ws(_col(c))
    return F.when(v.rlike(WHOLE_NUMBER),
                  F.regexp_replace(v, r"\.0*$", "").try_cast("long"))


def number_text(c: Column | str) -> Column:
    """A spreadsheet number's text with commas and surrounding white space removed."""
    return strip_ws(F.replace(_col(c), F.lit(","), F.lit("")))


def parse_number_text(v: Column) -> Column:
    """Value of a cleaned number text: a lone '-' is 0, junk or NULL is 0."""
    return F.coalesce(F.when(v == "-", F.lit(0.0))
                      .when(v.rlike(PLAIN_DECIMAL), v.try_cast("double")), F.lit(0.0))


def messy_number(c: Column | str) -> Column:
    """Parse a spreadsheet number: commas removed, a lone '-' is 0, junk is 0.

    Negative values survive; NULL, blank, 'n/a', 'nan' or 'inf' become 0.
    """
    return parse_number_text(number_text(c))
