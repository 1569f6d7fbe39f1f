"""Numbers read from title ids, for natural sorting and id allocation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of generated title ids.
ID_PREFIX = "s"


def id_sort_key(c: str | Column) -> Column:
    """Every digit of the id read as one number: ``s1a2`` gives 12, ``x7`` gives 7.

    Null when the id holds no digit or the number exceeds 64 bits.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def id_number(c: str | Column, prefix: str = ID_PREFIX) -> Column:
    """The allocation number of an id.

    The first occurrence of ``prefix`` is removed (text before it stays), then
    the longest leading run of blanks, an optional sign and digits is read:
    ``s1a2`` gives 1, ``s-5`` gives -5, ``x7``, ``S4`` and ``ss3`` give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(col, f"(?s)^(.*?){_quote(prefix)}", "$1") if prefix else col
    lead = F.regexp_extract(stripped, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(lead != "", lead.try_cast("bigint"))


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def format_id(n: Column, prefix: str = ID_PREFIX) -> Column:
    """``prefix`` followed by the decimal of ``n``."""
    return F.concat(F.lit(prefix), n.cast("string"))
