"""Municipality code (PSGC) normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossledger.functions.text import _col, strip_ws


def norm_code(c: Column | str) -> Column:
    """Strip white space and a trailing '.0'; NULL, blank and 'nan' become NULL.

    Spreadsheet round trips turn codes into floats ('600401000.0') or the text
    'nan'; both sides of every code join go through this expression.
    """
    v = F.regexp_replace(strip_ws(_col(c)), r"\.0$", "")
    return F.when((v != "") & (F.lower(v) != "nan"), v)
