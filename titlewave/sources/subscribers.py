"""The saved subscriber list: one chat id per line of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Outer white space removed from each line: spaces, tabs, carriage returns, line feeds.
_OUTER_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file as ``line``; a missing file gives no lines."""
    try:
        return spark.read.text(path).withColumnRenamed("value", "line")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "line string")
        raise


def _parsed(lines: DataFrame) -> DataFrame:
    t = F.regexp_replace(F.col("line"), _OUTER_SPACE, "")
    return lines.withColumn("_id", F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("bigint")))


def chat_ids(lines: DataFrame) -> DataFrame:
    """Distinct valid chat ids: an optional sign and digits fitting 64 bits."""
    return _parsed(lines).filter(F.col("_id").isNotNull()).select(F.col("_id").alias("chat_id")).distinct()


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not chat ids, unchanged and with repeats kept."""
    return _parsed(lines).filter(F.col("_id").isNull()).select("line")


def as_lines(ids: DataFrame) -> DataFrame:
    """Chat ids as decimal text lines, one per distinct id."""
    return ids.select(F.col("chat_id").cast("string").alias("line")).distinct()


def save(ids: DataFrame, path: str) -> None:
    """Write the list as a new text file set at ``path``, one id per line."""
    as_lines(ids).write.mode("errorifexists").text(path)
