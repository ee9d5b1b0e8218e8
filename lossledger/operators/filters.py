"""Validated, composable filters over loss rows.

A ``LossFilter`` holds the optional query parameters the event and map
queries accept.  Absent parameters add no predicate; present ones are AND-ed
into a single Column so Catalyst can push the date and year bounds to the
Parquet scan.  Two generations of date semantics are kept as named modes:

* ``overlap`` (current): keep events whose closed interval overlaps the
  window: ``event_date_end >= start_date`` and ``event_date_start <= end_date``.
* ``start`` (legacy): both bounds test ``event_date_start``.

and two year semantics: ``stored`` compares the stored ``year`` column,
``start`` the calendar year of ``event_date_start``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FILTERS = ("province", "municipality", "disaster_category", "disaster_name", "commodity")


def _as_date(v) -> dt.date | None:
    if v is None or v == "":
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


@dataclass(frozen=True)
class LossFilter:
    province: str | None = None
    municipality: str | None = None
    disaster_category: str | None = None
    disaster_name: str | None = None
    commodity: str | None = None
    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    quarter: int | None = None
    year: int | None = None
    date_mode: str = "overlap"
    year_mode: str = "stored"

    def __post_init__(self):
        if self.quarter is not None and not 1 <= int(self.quarter) <= 4:
            raise ValueError(f"quarter must be between 1 and 4, got {self.quarter}")
        if self.year is not None and not 1900 <= int(self.year) <= 2100:
            raise ValueError(f"year must be between 1900 and 2100, got {self.year}")
        if self.date_mode not in ("overlap", "start"):
            raise ValueError(f"unknown date_mode {self.date_mode!r}")
        if self.year_mode not in ("stored", "start"):
            raise ValueError(f"unknown year_mode {self.year_mode!r}")
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))

    def predicates(self) -> list[Column]:
        preds: list[Column] = []
        for name in TEXT_FILTERS:
            value = getattr(self, name)
            if value not in (None, ""):
                # Case-insensitive, untrimmed equality; NULL never matches.
                preds.append(F.upper(F.col(name)) == F.upper(F.lit(value)))
        start, end = self.start_date, self.end_date
        if self.date_mode == "overlap":
            if start is not None:
                preds.append(F.col("event_date_end") >= F.lit(start))
            if end is not None:
                preds.append(F.col("event_date_start") <= F.lit(end))
        else:
            if start is not None:
                preds.append(F.col("event_date_start") >= F.lit(start))
            if end is not None:
                preds.append(F.col("event_date_start") <= F.lit(end))
        if self.quarter is not None:
            preds.append(F.quarter("event_date_start") == F.lit(int(self.quarter)))
        if self.year is not None:
            year_col = F.col("year") if self.year_mode == "stored" else F.year("event_date_start")
            preds.append(year_col == F.lit(int(self.year)))
        return preds

    def predicate(self) -> Column | None:
        preds = self.predicates()
        if not preds:
            return None
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out

    def apply(self, df: DataFrame) -> DataFrame:
        pred = self.predicate()
        return df if pred is None else df.where(pred)


def check_limit(limit: int | None, default: int, maximum: int) -> int:
    """A row limit from 1 to ``maximum``, ``default`` when absent."""
    if limit is None:
        return default
    limit = int(limit)
    if not 1 <= limit <= maximum:
        raise ValueError(f"limit must be between 1 and {maximum}, got {limit}")
    return limit
