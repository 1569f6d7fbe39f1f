"""Typing of text fields: dates in two spellings, years as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from titlewave.schema import KEY, PAYLOAD

ISO_DATE = "yyyy-MM-dd"
LONG_DATE = "MMMM d, yyyy"  # e.g. "September 25, 2021"
SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """A date from ``yyyy-MM-dd`` or ``MMMM d, yyyy`` text with outer blanks removed.

    Text that names no real day in either spelling gives null.
    """
    t = F.trim(_col(c))
    return F.coalesce(F.try_to_date(t, ISO_DATE), F.try_to_date(t, LONG_DATE))


def parse_iso_date(c: str | Column) -> Column:
    """A date from ``yyyy-MM-dd`` text only, else null (edit requests use this form)."""
    return F.try_to_date(_col(c), ISO_DATE)


def parse_int(c: str | Column) -> Column:
    """An int from an optional sign and digits, outer blanks removed; else null.

    ``''``, ``'n/a'`` and ``'2019.0'`` give null; values outside the int range give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def typed_title_columns(date_col: Column, year_col: Column) -> list[Column]:
    """The twelve title columns in catalog order with the given typed date and year."""
    out = []
    for c in [KEY] + PAYLOAD:
        if c == "date_added":
            out.append(date_col.alias(c))
        elif c == "release_year":
            out.append(year_col.alias(c))
        else:
            out.append(F.col(c))
    return out
