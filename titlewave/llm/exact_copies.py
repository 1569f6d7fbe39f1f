"""Groups of documents with equal text, where one document of each group stays.

Texts are equal when they match after all blanks, tabs and line ends are deleted. A
few digests may hold a large part of all rows. The frequent-items pass (Misra-Gries
counters) finds them, their exact winners are counted with partial sums and
broadcast, and their rows are settled where they lie. All other digests are grouped
by an ordinary shuffle of narrow rows.

Null texts count as empty, so all empty texts form one group. In a group the longest
original text stays, then the smallest id; a null id comes last. Of rows that repeat
in full, exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlewave.session import materialize, run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Digests that hold at least this share of all rows are settled by broadcast: at most its inverse in number.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _best() -> Column:
    """Least for the row that stays."""
    return F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")


def copy_groups(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``."""
    rows = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        text_digest(F.col("text")).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(rows, run_folder(docs.sparkSession, "text-digests"))
    winner = [F.min(_best()).alias("best"), F.count(F.lit(1)).alias("group_size")]
    frequent = rows.freqItems(["text_sha256"], frequent_share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent_winners = rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*winner)
    frequent_winners = materialize(frequent_winners, run_folder(docs.sparkSession, "frequent-texts"))

    settled = rows.join(F.broadcast(frequent_winners), "text_sha256")
    others = rows.join(F.broadcast(frequent_winners.select("text_sha256")), "text_sha256", "left_anti")
    grouped = others.join(others.groupBy("text_sha256").agg(*winner), "text_sha256")
    return settled.unionByName(grouped).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = copy_groups(docs, frequent_share).where("kept").select(F.struct("doc_id", "text_sha256").alias("key"))
    keyed = docs.select(F.struct("doc_id", text_digest(F.col("text")).alias("text_sha256")).alias("key"), F.struct("*").alias("doc"))
    chars = F.length(F.coalesce("doc.text", F.lit("")))
    # rows of one id and digest meet in one task after the join; the longest of them stays
    staying = keyed.join(kept, "key", "left_semi").groupBy("key").agg(F.max_by("doc", chars).alias("doc"))
    return staying.select("doc.*")
