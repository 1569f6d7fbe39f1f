"""The feed of catalog snapshots: broker messages decoded and parsed into records.

Each message carries one title as a JSON object, keyed by ``show_id`` and
stamped with the snapshot it belongs to. Parsing is a narrow (map-only) step;
it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlewave.functions.conform import parse_date
from titlewave.functions.wire import decode_text, own_text, parse_record, reject_reason
from titlewave.schema import CORRUPT, FEED_SCHEMA, KEY, TITLE_COLUMNS

POSITION = ["partition", "offset"]


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     file_filter: str | None = None) -> DataFrame:
    """The feed as a stream of the Parquet files in ``folder``, with the declared message schema.

    ``file_filter`` is a glob on file names (for a folder that also holds other tables);
    ``max_files_per_trigger`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(folder)


def read_feed_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """The feed as a Kafka stream; needs the Kafka connector on the classpath.

    The snapshot stamp travels in a message header named ``snapshot_id``.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .option("includeHeaders", "true")
           .option("failOnDataLoss", "true")
           .load())
    stamp = F.filter("headers", lambda h: h["key"] == F.lit("snapshot_id"))[0]["value"]
    return raw.select("topic", "partition", "offset", "timestamp", "key", "value",
                      stamp.cast("string").cast("bigint").alias("snapshot_id"))


def balanced(feed: DataFrame) -> DataFrame:
    """The feed spread over at least the session's default parallelism.

    JSON parsing is the costly per-message step. A feed stored in fewer
    scan splits than there are cores (one large file with one row group,
    say) would parse in a few tasks; such an input is spread round-robin
    first. A feed of many files already has enough splits and is left as is.
    """
    target = feed.sparkSession.sparkContext.defaultParallelism
    return feed.repartition(target) if feed.rdd.getNumPartitions() < target else feed


def decode(feed: DataFrame) -> DataFrame:
    """Message text with its position and snapshot stamp; one row per input row.

    ``json`` is the value decoded as UTF-8 (null for a null value), ``key``
    the message key as text. Other broker metadata is dropped.
    """
    return feed.select(
        "partition", "offset", "timestamp", "snapshot_id",
        decode_text("key").alias("key"),
        decode_text("value").alias("json"),
    )


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message: exact replays (same topic, partition, offset) count once."""
    return feed.dropDuplicates(["topic", "partition", "offset"])


def without_replays(stream: DataFrame, within: str) -> DataFrame:
    """A feed stream in which a message replayed by the broker comes once, also in a later micro-batch.

    The positions of messages are kept for as long as ``within`` behind the newest
    publish time. Messages older than that are dropped, so it must exceed the longest
    delay of the feed.
    """
    return stream.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])


def _wire_field(name: str) -> Column:
    field = F.col("_rec").getField(name)
    return field if name == "release_year" else own_text(field, F.col("json"))


def classify(feed: DataFrame) -> DataFrame:
    """Every message parsed, with ``reason`` null for records and set for rejects.

    Adds the twelve wire fields (year as int), ``corrupt`` (the year was not a
    JSON integer) and ``reason`` (``empty``, ``malformed`` or ``missing_key``).
    """
    # The parse is the costly step. Producing it through a one-row explode keeps
    # it in its own operator: filters on the parsed fields cannot be pushed
    # beneath it, so each message is parsed once, after any rebalancing.
    parsed = feed.withColumn("json", decode_text("value")).withColumn(
        "_rec", F.explode(F.array(parse_record("json"))))
    reason = reject_reason("value", "json", F.col("_rec").getField(KEY))
    return parsed.select(
        "*",
        *[_wire_field(c).alias(c) for c in TITLE_COLUMNS],
        F.col("_rec").getField(CORRUPT).isNotNull().alias("corrupt"),
        reason.alias("reason"),
    ).drop("_rec")


def records(feed: DataFrame) -> DataFrame:
    """Messages that yield a title record: position, stamp, publish time, fields, corrupt flag."""
    c = classify(feed).filter(F.col("reason").isNull())
    return c.select("partition", "offset", "snapshot_id", "timestamp", *TITLE_COLUMNS, "corrupt")


def rejects(feed: DataFrame) -> DataFrame:
    """Messages that yield no record, with the reason and the raw value."""
    c = classify(feed).filter(F.col("reason").isNotNull())
    return c.select("partition", "offset", "snapshot_id", "reason", "timestamp", "key", "value")


def conform_records(recs: DataFrame) -> DataFrame:
    """Parsed records with ``date_added`` typed from either spelling."""
    cols = [F.col(c) for c in ["partition", "offset", "snapshot_id"]]
    extra = [c for c in recs.columns if c not in ["partition", "offset", "snapshot_id"] + TITLE_COLUMNS]
    typed = [parse_date(c).alias(c) if c == "date_added" else F.col(c) for c in TITLE_COLUMNS]
    return recs.select(*cols, *typed, *[F.col(c) for c in extra])
