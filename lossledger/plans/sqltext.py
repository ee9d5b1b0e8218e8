"""SQL text fragments for the statements of job results kept beside each job.

Each job module states, as plain SQL over the stored tables (registered as
views under their table names), what the job returns.  The test suite runs
that SQL in DuckDB and compares it with the Spark result.  These helpers
spell the shared cleaning rules once so the statements stay readable.
"""

from lossledger.functions.text import WHITESPACE_CLASS

_WS = WHITESPACE_CLASS


def strip(x: str) -> str:
    """Remove surrounding white space (Unicode spaces included)."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def up(x: str) -> str:
    """Strip and upper-case; blank stays blank."""
    return f"upper({strip(x)})"


def nn(x: str) -> str:
    """Strip and upper-case; blank becomes NULL."""
    return f"nullif(upper({strip(x)}), '')"


def xsum(x: str) -> str:
    """Exact sum of a two-decimal measure, as DOUBLE."""
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,8))) AS DOUBLE)"


def xsum0(x: str) -> str:
    """Exact sum with NULL counted as 0."""
    return f"CAST(COALESCE(SUM(CAST({x} AS DECIMAL(38,8))), 0) AS DOUBLE)"


def dsum0(x: str) -> str:
    """Exact decimal sum with NULL counted as 0, kept as DECIMAL."""
    return f"COALESCE(SUM(CAST({x} AS DECIMAL(38,8))), CAST(0 AS DECIMAL(38,8)))"


def utc_date(x: str) -> str:
    """UTC calendar date of a timestamp."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch({x}) / 86400) AS INTEGER))"


def code(x: str) -> str:
    """Municipality code without white space or a trailing '.0'; blank/'nan' NULL."""
    v = f"regexp_replace({strip(x)}, '\\.0$', '')"
    return f"CASE WHEN {v} <> '' AND lower({v}) <> 'nan' THEN {v} END"


LOSS_EVENT_COLUMNS_SQL = (
    "report_id, source_file, loaded_at, year, event_date_start, event_date_end, province, "
    "municipality, psgc_code, commodity, disaster_type_raw, disaster_category, disaster_name, "
    "area_partially_damaged_ha, area_totally_damaged_ha, area_total_affected_ha, "
    "farmers_affected, volume_loss_mt, losses_php_production_cost, losses_php_farm_gate, "
    "losses_php_grand_total, sanitation_remarks"
)
