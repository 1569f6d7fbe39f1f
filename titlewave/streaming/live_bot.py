"""The bot's answers while the notifier runs: both share one history of sent messages.

Updates are kept as they come, and each is answered once no message can still be sent
that belongs before it. A cycle's messages join the history when its snapshot is
applied, numbered on from what was there, so ``/getlatest`` returns what the same run
has just sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titlewave.operators.bot import ALREADY_SUBSCRIBED, NOW_SUBSCRIBED, replies
from titlewave.operators.messages import append_sent
from titlewave.session import materialize
from titlewave.streaming.commits import CommitLog, fresh
from titlewave.streaming.reconcile import APPLIED, SnapshotReconciler
from titlewave.streaming.subscriptions import SubscriberListKeeper

HISTORY_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("path", T.StringType()), T.StructField("last_seq", T.LongType()),
    T.StructField("sent_at", T.TimestampType())])
UPDATES_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])
ANSWERS_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


class LiveBot:
    """``foreachBatch`` handler of the bot's updates, beside the reconciler that sends notifications."""

    def __init__(self, spark: SparkSession, root: str, keeper: SubscriberListKeeper, notifier: SnapshotReconciler, history: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keeper = keeper
        self.notifier = notifier
        self.first_history = history
        self.updates = CommitLog(spark, f"{self.root}/updates_log", UPDATES_SCHEMA)
        self.history_log = CommitLog(spark, f"{self.root}/history_log", HISTORY_SCHEMA)
        self.answers = CommitLog(spark, f"{self.root}/answers_log", ANSWERS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.keeper(batch, batch_id)
        if batch_id not in {r.batch_id for r in self.updates.rows()}:
            path = fresh(f"{self.root}/updates")
            batch.write.parquet(path)
            self.updates.append([(batch_id, path)])

    def _extend_history(self) -> list:
        """Add the messages of newly applied snapshots to the history."""
        if not self.history_log.rows():
            path = fresh(f"{self.root}/history")
            self.first_history.select("seq", "sent_at", "chat_id", "show_id", "message").write.parquet(path)
            top = self.spark.read.parquet(path).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
            self.history_log.append([(0, path, top, None)])
        known = {r.snapshot_id for r in self.history_log.rows()}
        for row in self.notifier.applied.read().orderBy("snapshot_id").collect():
            if row.status != APPLIED or row.snapshot_id in known or not row.outbox:
                continue
            last = max(r.last_seq for r in self.history_log.rows())
            outbox = self.spark.read.parquet(row.outbox)
            sent_at = self.notifier.sent_at(row.snapshot_id)
            none = self.first_history.limit(0)
            path = fresh(f"{self.root}/history")
            added = materialize(append_sent(none, outbox, sent_at, fresh(f"{self.root}/numbered"), newest=last), path)
            self.history_log.append([(row.snapshot_id, path, last + added.count(), sent_at)])
        return self.history_log.rows()

    def history(self) -> DataFrame:
        """Every message sent, those of earlier runs first."""
        return self.spark.read.parquet(*[r.path for r in self._extend_history()])

    def answer(self, everything: bool = False) -> None:
        """Answer the updates that came before the newest cycle's messages, or all there are.

        Later cycles are sent later, so no message can join the history before these
        updates any more. With ``everything``, updates are answered from what is sent by now.
        """
        history = self.history()
        settled = max((r.sent_at for r in self.history_log.rows() if r.sent_at), default=None)
        paths = [r.path for r in self.updates.rows()]
        if not paths or (settled is None and not everything):
            return
        open_updates = self.spark.read.parquet(*paths)
        answered = [r.path for r in self.answers.rows()]
        known = self.keeper.before(0)
        if answered:
            past = self.spark.read.parquet(*answered)
            open_updates = open_updates.join(past.select("update_id"), "update_id", "left_anti")
            known = known.unionByName(past.where(F.col("reply").isin(NOW_SUBSCRIBED, ALREADY_SUBSCRIBED)).select("chat_id")).distinct()
        if not everything:
            open_updates = open_updates.where(F.col("received_at") <= F.lit(settled))
        path = fresh(f"{self.root}/replies")
        replies(open_updates, known, history, fresh(f"{self.root}/timeline")).write.parquet(path)
        self.answers.append([(path,)])

    def sent(self) -> DataFrame:
        """All answers so far."""
        paths = [r.path for r in self.answers.rows()]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], "update_id long, chat_id long, reply string")
