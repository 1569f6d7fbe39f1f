"""Notification text and its fingerprint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from titlewave.schema import FLAG, HEADERS, MESSAGE_FIELDS


def header(flag: str | Column = FLAG) -> Column:
    """The header line for a change flag; null for flags that are not pending."""
    f = F.col(flag) if isinstance(flag, str) else flag
    expr = None
    for name, text in HEADERS.items():
        expr = (F.when(f == name, F.lit(text)) if expr is None
                else expr.when(f == name, F.lit(text)))
    return expr


def message(flag: str | Column = FLAG, fields: list[str] = MESSAGE_FIELDS) -> Column:
    """The notification for one changed row.

    The header, a blank line, then one ``*name:* value`` line per field, every
    line ending in a newline. Values print as text (dates as ``yyyy-MM-dd``,
    years in decimal) and null prints as ``null``; nothing is escaped.
    """
    parts: list[Column] = [header(flag), F.lit("\n\n")]
    for name in fields:
        parts.append(F.lit(f"*{name}:* "))
        parts.append(F.coalesce(F.col(name).cast("string"), F.lit("null")))
        parts.append(F.lit("\n"))
    return F.concat(*parts)


def fingerprint(c: str | Column = "message") -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col, 256)
