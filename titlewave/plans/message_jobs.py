"""Jobs over the message history, the subscriber list and the bot's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlewave.operators import bot, messages
from titlewave.plans import common
from titlewave.sources import subscribers as subs_src


def suppress_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Sent messages that differ from the previous one for the same chat and title."""
    return messages.suppress_repeats(common.message_log(spark, tables))


def latest_notification(spark: SparkSession, tables: str) -> DataFrame:
    """The most recent notification sent to anyone."""
    return messages.latest_notification(common.message_log(spark, tables))


def getlatest_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Replies to ``/getlatest`` commands: the latest notification sent before each."""
    return messages.getlatest_replies(common.bot_updates(spark, tables), common.message_log(spark, tables))


def ledger_from_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The last-sent fingerprint per chat and title, rebuilt and written as a new ledger."""
    folder = common.out_folder(spark, "ledger_from_history", out)
    messages.ledger_from_history(common.message_log(spark, tables)).write.mode(
        "errorifexists").parquet(f"{folder}/ledger")
    return spark.read.parquet(f"{folder}/ledger")


def delivery_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per chat: messages, titles, repeats, first and last send."""
    return messages.delivery_counts(common.message_log(spark, tables))


def subscribers_load(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct valid chat ids of the saved subscriber list."""
    return common.subscribers(spark, tables)


def subscriber_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Subscriber-list lines that are not chat ids."""
    return subs_src.rejects(common.subscriber_lines(spark, tables))


def subscribe_batch(spark: SparkSession, tables: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, saved_lines)``: presses processed and the grown list written as text."""
    folder = common.out_folder(spark, "subscribe", out)
    outcomes, grown = bot.subscribe(common.bot_updates(spark, tables), common.subscribers(spark, tables))
    subs_src.save(grown, f"{folder}/subscribers")
    return outcomes, subs_src.read_lines(spark, f"{folder}/subscribers")


def subscribe(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Each subscribe press's outcome; the grown list is written back."""
    return subscribe_batch(spark, tables, out)[0]


def subscribers_save(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The subscriber list as written after a batch of subscriptions."""
    return subscribe_batch(spark, tables, out)[1]
