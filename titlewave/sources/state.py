"""The stored change state: typing of its text columns, and versioned storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlewave.functions.conform import parse_date, parse_int
from titlewave.schema import DELETED, FLAG, KEY, PAYLOAD, STATE_COLUMNS, TEXT_STATE_SCHEMA, TYPED_STATE_SCHEMA


def conform_state(text_state: DataFrame) -> DataFrame:
    """Stored text state as typed columns: key, eleven title columns, flag.

    ``date_added`` is read from either spelling, ``release_year`` from an
    optional sign and digits; anything else becomes null. Other columns,
    the flag included, are copied unchanged.
    """
    cols = []
    for c in [KEY] + PAYLOAD:
        if c == "date_added":
            cols.append(parse_date(c).alias(c))
        elif c == "release_year":
            cols.append(parse_int(c).alias(c))
        else:
            cols.append(F.col(c))
    return text_state.select(*cols, F.col(FLAG))


def live_rows(typed_state: DataFrame) -> DataFrame:
    """Stored rows that are not tombstones; a null flag counts as live."""
    return typed_state.filter(~F.col(FLAG).eqNullSafe(F.lit(DELETED)))


def empty_state(spark: SparkSession) -> DataFrame:
    """An empty typed state with the state schema."""
    return spark.createDataFrame([], TYPED_STATE_SCHEMA)


def create_state_table(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty typed state table at ``path`` and return it."""
    empty_state(spark).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_store(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    # Plain text formats carry no column types; guessing them would alter values.
    if fmt in ("json", "csv", "xml"):
        reader = reader.schema(TEXT_STATE_SCHEMA)
    return reader.load().select(*STATE_COLUMNS)


def text_of(typed: DataFrame) -> DataFrame:
    """Typed rows as stored text: dates as ``yyyy-MM-dd``, years in decimal."""
    return typed.select(*[F.col(c).cast("string").alias(c) for c in STATE_COLUMNS])


def _checksum(state: DataFrame):
    """Row count and an order-free checksum that tells null from empty text."""
    return state.agg(F.count(F.lit(1)), F.sum(F.xxhash64(
        *[F.struct(F.col(c).isNull(), F.col(c)) for c in STATE_COLUMNS]).cast("decimal(38,0)"))).first()


def copy_state(spark: SparkSession, source_format: str, source_options: dict[str, str],
               target_format: str, target_options: dict[str, str]) -> DataFrame:
    """Copy the text state between two stores and return it as read back from the target.

    The target must be new: an existing one is an error, so no older row can mix
    in and nothing is overwritten. A store that cannot keep every value (null
    apart from empty text, say) is an error too.
    """
    state = read_store(spark, source_format, source_options)
    state.write.format(target_format).options(**target_options).mode("errorifexists").save()
    copied = read_store(spark, target_format, target_options)
    if _checksum(state) != _checksum(copied):
        raise ValueError(f"the {target_format} store did not keep every value of the state")
    return copied
