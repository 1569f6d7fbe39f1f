"""The notification cycle: pending changes become messages for every subscriber.

Steps, each a DataFrame operator: fetch pending rows, render and fingerprint
each once (before the fan-out, since the text does not depend on the
reader), rank them in sending order, pair them with every subscriber, drop
deliveries whose exact text was the last one sent for that chat and title,
number each chat's messages, and finally acknowledge the changes and purge
delivered deletions from the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlewave.functions.render import fingerprint, message
from titlewave.operators.membership import with_likely
from titlewave.operators.ordered import DEFAULT_WIDTH, integer_buckets, number_rows, running_sum
from titlewave.schema import DELETED, FLAG, KEY, NEW, PENDING_FLAGS, UNCHANGED, UPDATED

# A table is broadcast only when it is counted, or measured, to be within these bounds.
BROADCAST_SUBSCRIBERS = 1_000_000
BROADCAST_ROWS = 100_000
# Spark's driver holds a broadcast several times over while it builds it, so texts have the tightest bound.
BROADCAST_TEXT_BYTES = 16 << 20
# Messages built by one task, and the longest run of them made from one row.
ROWS_PER_TASK = 1_000_000
RUN_ROWS = 64


def pending(state: DataFrame) -> DataFrame:
    """Stored rows whose change has not been notified (flag exactly new, updated or deleted)."""
    return state.filter(F.col(FLAG).isin(*PENDING_FLAGS))


def flag_rank(c: str | Column = FLAG) -> Column:
    """Sending order of the flags: new rows, then changed, then deleted."""
    f = F.col(c) if isinstance(c, str) else c
    return F.when(f == NEW, 1).when(f == UPDATED, 2).when(f == DELETED, 3)


def buckets(state: DataFrame) -> DataFrame:
    """One row per pending flag: the number of distinct keys and the keys in code point order.

    The key list of a bucket is as large as the bucket, so this suits reports on
    small pending sets; the notification cycle never builds it.
    """
    return pending(state).groupBy(FLAG).agg(
        F.count_distinct(KEY).alias("n_titles"),
        F.sort_array(F.collect_set(KEY)).alias("show_ids"),
    )


def render(state: DataFrame) -> DataFrame:
    """Key, flag and notification text for each pending row."""
    return pending(state).select(KEY, FLAG, message().alias("message"))


def fingerprints(rendered: DataFrame) -> DataFrame:
    return rendered.withColumn("fingerprint", fingerprint("message"))


def bucket_rows(state: DataFrame) -> DataFrame:
    """``logg, show_id`` once for each pending flag and key, so no bucket has to fit in one row."""
    return pending(state).select(FLAG, KEY).distinct()


def _spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the default parallelism, so the side that streams is not one task.

    The streamed side is narrow and far smaller than the product it feeds, so
    one round-robin shuffle of it is cheap next to building the product.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def pair_all(rows: DataFrame, subscribers: DataFrame, broadcast_up_to: int = BROADCAST_SUBSCRIBERS) -> DataFrame:
    """Every row paired with every subscriber.

    The output is the full product by definition. Up to ``broadcast_up_to``
    subscribers are broadcast to the spread rows. A longer list is dealt into
    parts of at most about that size, and each row is copied once per part.
    """
    n_subs = subscribers.count()
    if n_subs <= broadcast_up_to:
        return _spread(rows).join(F.broadcast(subscribers), how="inner")
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_subs // broadcast_up_to))
    copies = rows.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = subscribers.withColumn("_part", F.pmod(F.xxhash64("chat_id"), F.lit(parts)).cast("int"))
    return copies.join(dealt, "_part", "inner").drop("_part")


def fan_out(state: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per subscriber and pending row: chat id, key, flag."""
    return pair_all(pending(state).select(KEY, FLAG), subscribers.select("chat_id")).select(
        "chat_id", KEY, FLAG)


def ranked_pending(rows: DataFrame, scratch: str) -> DataFrame:
    """Pending rows with ``_rank``, their place 0..n-1 in sending order (flag, then key in code point order)."""
    ranked = number_rows(rows.withColumn("_fr", flag_rank()), [F.col("_fr").asc(), F.col(KEY).asc()], "_rank", scratch)
    return ranked.withColumn("_rank", F.col("_rank") - 1).drop("_fr")


def open_runs(subscribers: DataFrame, n_rows: int, skipped: DataFrame | None, run_rows: int = RUN_ROWS,
              scan_rows: int = DEFAULT_WIDTH) -> DataFrame:
    """Per chat, the unbroken runs of ranks it is to receive, none longer than a block of ``run_rows`` ranks.

    ``skipped`` holds the (``chat_id``, ``_rank``) pairs left out. Each run is one
    row: first and last rank, and how many ranks the chat skips before it. Only
    the skipped pairs are sorted, in buckets of ``scan_rows`` ranks, never the full product.
    The runs are cut into blocks last: Spark cannot foresee how many blocks there are, and
    would broadcast a summary of each through the driver.
    """
    bucket = integer_buckets("_rank", scan_rows)
    last_bucket = max(n_rows - 1, 0) // scan_rows
    marks = subscribers.select(
        "chat_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_bucket).cast("long"))).alias("_bucket")
    ).select("chat_id", (F.col("_bucket") * scan_rows).alias("_rank"), F.lit(0).alias("_skip"))
    if skipped is not None:
        marks = marks.unionByName(skipped.select("chat_id", "_rank", F.lit(1).alias("_skip")))
    counted = running_sum(marks, ["chat_id"], ["_rank", "_skip"], bucket, F.col("_skip"), "_skipped")
    following = F.lead("_rank").over(Window.partitionBy("chat_id", bucket).orderBy("_rank", "_skip"))
    end = F.least((bucket + 1) * scan_rows, F.lit(n_rows))
    runs = counted.select("chat_id", (F.col("_rank") + F.col("_skip")).alias("_from"),
                          (F.coalesce(following, end) - 1).cast("long").alias("_to"), "_skipped").filter("_from <= _to")
    first, last = integer_buckets("_from", run_rows), integer_buckets("_to", run_rows)
    start = F.col("_block") * run_rows
    return runs.withColumn("_block", F.explode(F.sequence(first, last))).select(
        "chat_id", F.greatest("_from", start).alias("_from"), F.least("_to", start + run_rows - 1).alias("_to"), "_skipped")


def holding(entries: DataFrame) -> DataFrame:
    """Entries of a ledger with a ``version`` that no later version replaces for their chat and title."""
    newest = F.max("version").over(Window.partitionBy("chat_id", KEY))
    return entries.withColumn("_newest", newest).where("version = _newest").drop("version", "_newest")


def deliver(ranked: DataFrame, subscribers: DataFrame, ledger: DataFrame | None = None,
            broadcast_rows: int = BROADCAST_ROWS, broadcast_bytes: int = BROADCAST_TEXT_BYTES,
            n_subscribers: int | None = None) -> DataFrame:
    """Every ranked row for every subscriber, less what the ledger holds, numbered per chat from 1.

    The rows already sent are found first, by joining the ledger with the far
    smaller pending rows. The remaining runs of ranks then meet the pending rows by
    blocks of ranks, so the product is built once, already numbered, and is never
    shuffled. A message's copies for all chats are made next to each other, which
    keeps the written table small.

    The ledger may have a column ``version``; then only the newest entries of a chat
    and title count, and they are looked up for the pending titles alone.
    """
    subs = subscribers.select("chat_id")
    texts = [F.octet_length(c) for c, kind in ranked.dtypes if kind == "string"]
    size = F.sum(sum((F.coalesce(t, F.lit(0)) for t in texts), F.lit(0)))
    n_rows, n_bytes = ranked.agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    n_subs = subs.count() if n_subscribers is None else n_subscribers
    versioned = ledger is not None and "version" in ledger.columns
    skipped = None
    if ledger is not None:
        narrow = ranked.select(KEY, "fingerprint", "_rank")
        held = ledger.select("chat_id", KEY, "fingerprint", *["version"] * versioned)
        if versioned and n_rows <= broadcast_rows:
            held = holding(held.join(F.broadcast(narrow.select(KEY)), KEY, "left_semi"))
        elif versioned:
            held = holding(with_likely(held, narrow, [KEY], n_rows).where("likely").drop("likely"))
        if n_rows <= broadcast_rows:
            sent = held.join(F.broadcast(narrow), [KEY, "fingerprint"])
        else:
            # Most of the ledger is about other messages; a bitmap drops it before the shuffle.
            sent = with_likely(held, narrow, [KEY, "fingerprint"], n_rows).where("likely").drop("likely").join(
                narrow, [KEY, "fingerprint"])
        listed = F.broadcast(subs) if n_subs <= BROADCAST_SUBSCRIBERS else subs
        skipped = sent.join(listed, "chat_id", "left_semi").select("chat_id", "_rank").distinct()
    cores = ranked.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-n_rows * n_subs // ROWS_PER_TASK))
    # A long list of subscribers is dealt into parts, so that one block of ranks is not one task.
    parts = max(1, -(-RUN_ROWS * n_subs // ROWS_PER_TASK), -(-cores * RUN_ROWS // max(n_rows, 1)))
    block = F.floor(F.col("_from") / RUN_ROWS).alias("_block")
    runs = open_runs(subs, n_rows, skipped).select(
        "*", block, F.pmod(F.xxhash64("chat_id"), F.lit(parts)).cast("int").alias("_part")).repartition(tasks, "_block", "_part")
    if n_rows <= broadcast_rows and n_bytes <= broadcast_bytes:
        pairs = runs.withColumn("_rank", F.explode(F.sequence("_from", "_to"))).join(F.broadcast(ranked), "_rank")
    else:
        blocks = ranked.select("*", F.floor(F.col("_rank") / RUN_ROWS).alias("_block"), F.explode(
            F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")).repartition(tasks, "_block", "_part")
        # Both sides look small enough to broadcast, whatever their true size.
        pairs = blocks.hint("merge").join(runs, ["_block", "_part"]).where("_rank between _from and _to")
    seq = (F.col("_rank") - F.col("_skipped") + 1).cast("int").alias("seq")
    return pairs.select("chat_id", seq, *[c for c in ranked.columns if c != "_rank"])


def delivery_order(state: DataFrame, subscribers: DataFrame, scratch: str) -> DataFrame:
    """Fan-out rows numbered per chat in sending order."""
    ranked = ranked_pending(pending(state).select(KEY, FLAG), scratch)
    return deliver(ranked, subscribers).select("chat_id", KEY, FLAG, "seq")


def next_ledger(ledger: DataFrame, deliveries: DataFrame, n_titles: int | None = None,
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The ledger with each delivery's fingerprint replacing older ones per chat and key.

    With ``n_titles``, the checked number of distinct titles among the
    deliveries, at most ``broadcast_rows``: ledger rows of other titles pass
    through a broadcast anti-join untouched, and only the slice of touched
    titles is merged with the deliveries, so the large ledger is not shuffled. With
    more titles, a bitmap of them tells which rows can stay where they are.
    """
    d = deliveries.select("chat_id", KEY, "fingerprint")
    old = ledger.select("chat_id", KEY, "fingerprint")
    if n_titles is None:
        return old.join(d, ["chat_id", KEY], "left_anti").unionByName(d)
    if n_titles > broadcast_rows:
        marked = with_likely(old, d.select(KEY).distinct(), [KEY], n_titles)
        untouched, touched = (marked.where(side).drop("likely") for side in ("not likely", "likely"))
    else:
        titles = F.broadcast(d.select(KEY).distinct())
        untouched, touched = (old.join(titles, KEY, side) for side in ("left_anti", "left_semi"))
    return untouched.unionByName(_not_sent_again(touched, d)).unionByName(d)


def _not_sent_again(entries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Ledger entries without a delivery for their chat and title.

    There can be far more deliveries than entries. A bitmap of the entries drops most
    of them before the shuffle. The rest is never broadcast: written deliveries are so
    well compressed that Spark takes them for a small table.
    """
    pair = ["chat_id", KEY]
    again = with_likely(deliveries.select(*pair), entries, pair, entries.count()).where("likely").select(*pair)
    return entries.join(again.hint("merge"), pair, "left_anti")


def acknowledge(state: DataFrame, anyone_subscribed: bool) -> DataFrame:
    """New and updated rows become ``no changes`` when someone was notified."""
    if not anyone_subscribed:
        return state
    flag = F.when(F.col(FLAG).isin(NEW, UPDATED), F.lit(UNCHANGED)).otherwise(F.col(FLAG))
    return state.withColumn(FLAG, flag)


def purge_tombstones(state: DataFrame, anyone_subscribed: bool) -> DataFrame:
    """Rows flagged deleted are removed once their deletion was notified."""
    if not anyone_subscribed:
        return state
    return state.filter(~F.col(FLAG).eqNullSafe(F.lit(DELETED)))


def send_pending(state: DataFrame, subscribers: DataFrame, ledger: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """The messages of one notification cycle and the state after it: ``(outbox, next_state)``.

    The outbox has one row per message sent: chat id, per-chat sequence number,
    key, flag, text and fingerprint. The rendered pending rows are written to
    ``scratch`` once.
    """
    ranked = ranked_pending(fingerprints(render(state)), scratch)
    n_subs = subscribers.count()
    outbox = deliver(ranked, subscribers, ledger, n_subscribers=n_subs).select("chat_id", "seq", KEY, FLAG, "message", "fingerprint")
    anyone = n_subs > 0
    return outbox, purge_tombstones(acknowledge(state, anyone), anyone)


def notify_cycle(state: DataFrame, subscribers: DataFrame, ledger: DataFrame,
                 scratch: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One notification cycle: ``(outbox, next_state, next_ledger)``; see ``send_pending``.

    A suppressed delivery already holds its fingerprint in the ledger, so the sent
    messages alone replace entries.
    """
    outbox, after = send_pending(state, subscribers, ledger, scratch)
    return outbox, after, next_ledger(ledger, outbox)
