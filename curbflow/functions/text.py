"""Text normalisation and list parsing for the raw ticket export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_JUNCTION = "No Junction"

# A bracketed list of single- or double-quoted strings, commas between, white space ignored.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
LIST_TEXT_PATTERN = r"^\[\s*(?:" + _QUOTED + r"(?:\s*,\s*" + _QUOTED + r")*)?\s*\]$"
QUOTED_ITEM_PATTERN = _QUOTED


def parse_list_text(col: Column | str) -> Column:
    """List text -> array<string>.

    Null gives []; a bracketed list of quoted strings gives its items without quotes;
    any other text gives a one-item list holding the text unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    items = F.regexp_extract_all(c, F.lit(QUOTED_ITEM_PATTERN), 0)
    unquoted = F.transform(items, lambda x: x.substr(F.lit(2), F.length(x) - 2))
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c.rlike(LIST_TEXT_PATTERN), unquoted)
        .otherwise(F.array(c))
    )


def normalize_junction(col: Column | str) -> Column:
    """Null junction -> 'No Junction'; other names are kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(NO_JUNCTION))


def strip_ws(col: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks), like Python's str.strip."""
    # Only before a Unicode line end does the pattern find more than a plain trim, which is several times as fast.
    unusual = col.endswith("\u0085") | col.endswith("\u2028") | col.endswith("\u2029")
    return F.when(unusual, F.regexp_replace(col, r"^\s+|\s+$", "")).otherwise(F.btrim(col, F.lit(" \t\n\x0b\f\r")))


def normalize_vehicle(col: Column | str) -> Column:
    """Null vehicle -> 'UNKNOWN'; otherwise upper-cased with outer white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("UNKNOWN")).otherwise(strip_ws(F.upper(c)))


def near_junction_flag(junction: Column) -> Column:
    """1 unless the stripped, lower-cased name is 'no junction', '' or 'nan'."""
    key = F.lower(strip_ws(junction))
    return F.when(key.isin("no junction", "", "nan"), F.lit(0)).otherwise(F.lit(1))


def validated_flag(col: Column | str) -> Column:
    """A ticket was forwarded when its upper-cased (untrimmed) flag text is TRUE or 1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.upper(c).isin("TRUE", "1"), F.lit(False))


def any_item_contains(items: Column, needle: str) -> Column:
    """1 when any upper-cased list item contains ``needle``."""
    # No needle holds a line break, so it can't be found across two items.
    return F.upper(F.array_join(items, "\n")).contains(needle).cast("int")
