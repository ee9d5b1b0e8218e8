"""Name and label cleaning as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping names: the set Python's
# str.isspace() accepts (ASCII controls, NEL, no-break and typographic spaces).
# Written so that the same class works in Java regex and in RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as one string, for trimming without a regex.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# Whole-value municipality corrections applied after normalisation, in any
# province: spelling variants found in the loss workbooks -> lookup spelling.
MUNICIPALITY_ALIASES = {
    "SAPIAN": "SAPI-AN",
    "DUENAS": "DUEÑAS",
    "CADIZ": "CITY OF CADIZ",
    "DON SALVADOR BENEDICTO": "SALVADOR BENEDICTO",
}

# Leading commodity code such as "01 - " in "01 - Rice".
COMMODITY_CODE_PREFIX = r"^[0-9]+\s*-\s*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, Unicode spaces included (like str.strip)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, else the value."""
    c = _col(c)
    return F.when(c != "", c)


def upper_strip(c: Column | str) -> Column:
    """Upper-case and strip; blanks stay blank (''), nulls stay null."""
    return F.upper(strip_ws(c))


def norm_name(c: Column | str) -> Column:
    """Upper-case and strip; a blank result becomes NULL."""
    return blank_to_null(upper_strip(c))


def norm_text_cell(c: Column | str) -> Column:
    """Upper-case and strip a text cell; blank or the whole value 'NAN' is NULL.

    Only the whole value is compared, so a label such as BANANA survives.
    """
    v = upper_strip(c)
    return F.when((v != "") & (v != "NAN"), v)


def apply_aliases(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Replace whole values found in ``aliases`` (keys are normalised names)."""
    aliases = MUNICIPALITY_ALIASES if aliases is None else aliases
    c = _col(c)
    if not aliases:
        return c
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), c)


def norm_municipality(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Normalised municipality with the fixed aliases applied."""
    return apply_aliases(norm_text_cell(c), aliases)


def strip_commodity_code(c: Column | str) -> Column:
    """Upper-case, strip, drop a leading numeric code; blank or 'NAN' is NULL."""
    v = strip_ws(F.regexp_replace(upper_strip(c), COMMODITY_CODE_PREFIX, ""))
    return F.when((v != "") & (v != "NAN"), v)


def is_blank(c: Column | str) -> Column:
    """True for NULL or a value made only of white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")
