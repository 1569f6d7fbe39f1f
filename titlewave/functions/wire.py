"""Decoding and parsing of feed messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from titlewave.schema import CORRUPT, WIRE_SCHEMA

# Reasons a message yields no title record.
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"


def decode_text(c: str | Column) -> Column:
    """Bytes as UTF-8 text; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


# The JSON parser rewrites numbers with a fraction or exponent (1.50 becomes 1.5). Such
# numbers are therefore handed to it as strings that begin with this private character.
_MARK = "\ue000"
_SPELLED_NUMBER = r"[:\[,]\s*-?[0-9]+[.eE]"
# What comes before the next such number: punctuation, whole strings and integers.
_BEFORE_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+\-]*+)'


def _mark_numbers(json: Column) -> Column:
    marked = F.regexp_replace(json, _BEFORE_NUMBER, f'$1"{_MARK}$2"')
    return F.when(json.rlike(_SPELLED_NUMBER) & ~F.contains(json, F.lit(_MARK)), marked).otherwise(json)


def own_text(field: Column, json: Column) -> Column:
    """A text field of ``parse_record`` with numbers spelled as in the message."""
    changed = F.contains(field, F.lit(_MARK)) & ~F.contains(json, F.lit(_MARK))
    return F.when(changed, F.regexp_replace(field, f'"?{_MARK}([0-9.eE+-]+)"?', "$1")).otherwise(field)


def parse_record(json_col: str | Column) -> Column:
    """The message text read as one JSON object against the wire schema.

    A field given a non-string JSON value keeps that value's JSON text, once
    ``own_text`` is applied to it; a year that is not a JSON integer becomes null and
    the raw text lands in ``_corrupt_record``.
    """
    col = _mark_numbers(F.col(json_col) if isinstance(json_col, str) else json_col)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(col, WIRE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **strict})


def reject_reason(value: str | Column, json_col: str | Column, key_col: str | Column) -> Column:
    """Why a message yields no record, or null when it yields one.

    ``empty``: no value or zero bytes. ``malformed``: not valid UTF-8, or not one
    complete JSON object. ``missing_key``: an object whose ``show_id`` is absent
    or null (field names are case-sensitive). The parser stops after the first
    object, so text behind it shows only when the whole is read as a list of one.
    """
    v = F.col(value) if isinstance(value, str) else value
    j = F.col(json_col) if isinstance(json_col, str) else json_col
    k = F.col(key_col) if isinstance(key_col, str) else key_col
    # Text that closes the list early doesn't close an object, and the other way round.
    one_value = (F.json_array_length(F.concat(F.lit("["), j, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"value":'), j, F.lit("}")))) == 1)
    return (
        F.when(v.isNull() | (F.length(v) == 0), F.lit(EMPTY))
        .when(~F.is_valid_utf8(j), F.lit(MALFORMED))
        .when(~F.coalesce(one_value, F.lit(False)), F.lit(MALFORMED))
        .when(k.isNotNull(), F.lit(None).cast("string"))
        .when(F.json_object_keys(j).isNull() | F.try_parse_json(j).isNull(), F.lit(MALFORMED))
        .otherwise(F.lit(MISSING_KEY))
    )
