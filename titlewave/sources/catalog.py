"""Catalog import from CSV text and publication of the catalog as feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titlewave.functions.conform import SIGNED_DIGITS, parse_date
from titlewave.operators.ordered import number_rows
from titlewave.schema import KEY, PAYLOAD, TITLE_COLUMNS

IMPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TITLE_COLUMNS])


# Marker the reader maps to null. Only an unquoted empty field produces it, so a
# quoted empty field ("") stays an empty string instead of becoming null too.
_CSV_NULL = "\u0000"


def read_import_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw import file: a header line, quoted fields, embedded newlines, all text.

    Text is kept exactly (no trimming); an empty field is null and a quoted
    empty field is the empty string.
    """
    return (spark.read.schema(IMPORT_SCHEMA)
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _CSV_NULL)
            .option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .csv(path))


def import_year(c: str) -> F.Column:
    """Import rule for years: an optional sign and digits within int range, else 0."""
    t = F.trim(F.col(c))
    return F.coalesce(F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int")), F.lit(0))


def missing_key(c: str = KEY) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def import_rejects(raw: DataFrame) -> DataFrame:
    """Import rows that cannot enter the catalog (null or empty key), repeats kept."""
    return raw.filter(missing_key()).select(*TITLE_COLUMNS, F.lit("missing_key").alias("reason"))


def typed_import(raw: DataFrame) -> DataFrame:
    """Import rows with a key, typed: dates from either spelling, years with 0 as default."""
    cols = []
    for c in TITLE_COLUMNS:
        if c == "date_added":
            cols.append(parse_date(c).alias(c))
        elif c == "release_year":
            cols.append(import_year(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.filter(~missing_key()).select(*cols)


def import_catalog(raw: DataFrame) -> DataFrame:
    """One typed row per key from the raw import rows.

    Repeated lines collapse. When one key has different contents, the greatest
    content wins, comparing the typed columns in catalog order, null lowest
    and text by code point. The choice is an aggregate with map-side partial
    results, so a key repeated on many lines does not gather in one task.
    """
    typed = typed_import(raw)
    content = F.struct(*[F.col(c) for c in PAYLOAD])
    best = typed.groupBy(KEY).agg(F.max(content).alias("_best"))
    return best.select(KEY, *[F.col("_best").getField(c).alias(c) for c in PAYLOAD])


def publish_messages(catalog: DataFrame, snapshot_id: int) -> DataFrame:
    """The catalog as keyed JSON messages of one snapshot.

    ``value`` holds exactly the twelve wire fields with nulls written as JSON
    null, the date as ``yyyy-MM-dd`` and the year as a JSON number.
    """
    fields = [F.col(c).cast("string").alias(c) if c == "date_added" else F.col(c) for c in TITLE_COLUMNS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return catalog.select(F.col(KEY).alias("key"), value.alias("value"),
                          F.lit(snapshot_id).cast("long").alias("snapshot_id"))


def write_messages(messages: DataFrame, path: str, scratch: str, topic: str = "titles", partitions: int = 6) -> None:
    """Append messages to a feed folder in the layout that the feed readers expect.

    A key always goes to the same partition. Offsets start at the snapshot id
    times 2^32, so those of different snapshots never meet.
    """
    numbered = number_rows(messages, [F.col("key").asc()], "_n", scratch)
    numbered.select(
        F.lit(topic).alias("topic"), F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"),
        (F.shiftleft("snapshot_id", 32) + F.col("_n")).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "snapshot_id",
    ).write.mode("append").parquet(path)


def write_messages_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic keyed by id; needs the Kafka connector."""
    (messages.select("key", "value",
                     F.array(F.struct(F.lit("snapshot_id").alias("key"),
                                      F.col("snapshot_id").cast("string").cast("binary").alias("value")))
                     .alias("headers"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
