"""What each chat is interested in, read from the titles it has watched.

Interests are the genres of the watched titles. Titles with the same set of genres are
alike to every chat, and there are far fewer such sets than titles, so chats are matched
with sets first and with titles only where a set counts for them. No step builds the
product of chats and titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlewave.operators import notify
from titlewave.operators.ordered import integer_buckets, running_sum
from titlewave.schema import FLAG, KEY, NEW


def genres(listed_in: str = "listed_in") -> Column:
    """The distinct comma-separated parts without outer blanks, in order; empty parts and null give none."""
    parts = F.transform(F.split(F.coalesce(listed_in, F.lit("")), ","), lambda g: F.trim(g))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda g: g != "")))


def watched_titles(history: DataFrame) -> DataFrame:
    """``chat_id, show_id`` once for each title that a chat has watched, however often."""
    return history.where(F.col(KEY).isNotNull()).select("chat_id", KEY).distinct()


def _genre_sets(titles: DataFrame) -> DataFrame:
    """Each distinct non-empty set of genres with one row per genre."""
    return titles.select("genres").distinct().where(F.size("genres") > 0).select("genres", F.explode("genres").alias("genre"))


def wanted_changes(ranked: DataFrame, state: DataFrame, watched: DataFrame) -> DataFrame:
    """``chat_id, _rank``: the pending rows that concern chats which have watched something.

    ``ranked`` holds the pending rows with ``_rank`` and ``listed_in``. Changed and
    deleted titles concern those who watched them, new ones those who watched a title
    of a common genre. A new title shares its own genres, so only one without any
    needs the look at who watched it.
    """
    rows = ranked.select(KEY, FLAG, "_rank", genres().alias("genres"))
    by_genre = (F.col(FLAG) == NEW) & (F.size("genres") > 0)
    own = watched.join(rows.where(~by_genre).select(KEY, "_rank"), KEY).select("chat_id", "_rank")
    likes = watched.join(state.select(KEY, F.explode(genres()).alias("genre")), KEY).select("chat_id", "genre").distinct()
    new = rows.where(by_genre)
    matched = likes.join(_genre_sets(new), "genre").select("chat_id", "genres").distinct()
    return own.unionByName(matched.join(new.select("genres", "_rank"), "genres").select("chat_id", "_rank"))


def deliver_wanted(ranked: DataFrame, state: DataFrame, subscribers: DataFrame, ledger: DataFrame, history: DataFrame) -> DataFrame:
    """The notification cycle's messages, less those that don't concern a subscriber, numbered per chat from 1.

    Subscribers who have watched nothing get every pending row.
    """
    watched = watched_titles(history).join(subscribers, "chat_id", "left_semi")
    viewers = watched.select("chat_id").distinct()
    everything = notify.deliver(ranked, subscribers.join(viewers, "chat_id", "left_anti"), ledger)
    held = ledger.join(ranked.select(KEY, "fingerprint", "_rank"), [KEY, "fingerprint"]).select("chat_id", "_rank")
    wanted = wanted_changes(ranked, state, watched).join(held, ["chat_id", "_rank"], "left_anti")
    numbered = running_sum(wanted, ["chat_id"], ["_rank"], integer_buckets("_rank"), F.lit(1), "seq")
    chosen = numbered.join(ranked, "_rank").withColumn("seq", F.col("seq").cast("int"))
    return everything.unionByName(chosen.select(*everything.columns))


def recommend(catalog: DataFrame, history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles that fit each chat's interests best and that it has not watched.

    A genre weighs as much as the share of a chat's watched titles that carry it, times
    the logarithm of its rarity in the catalog. A title scores the weights of its genres
    over the root of their number; of equal titles the one that more chats have watched
    comes first, then the smaller id. Returns ``chat_id, place, show_id, title, score``.
    Chats that watched no title of the catalog with a genre have no interests and no rows.
    """
    titles = catalog.select(KEY, "title", genres().alias("genres")).where(F.size("genres") > 0)
    watched = watched_titles(history).join(titles, KEY)
    n_titles = titles.agg(F.count(F.lit(1)).alias("n_titles"))
    rarity = titles.select(F.explode("genres").alias("genre")).groupBy("genre").count().join(
        F.broadcast(n_titles)).select("genre", F.log((F.col("n_titles") + 1) / F.col("count")).alias("rarity"))
    seen = watched.groupBy("chat_id").agg(F.count(F.lit(1)).alias("n_seen"))
    weights = watched.select("chat_id", F.explode("genres").alias("genre")).groupBy("chat_id", "genre").count().join(
        seen, "chat_id").join(rarity, "genre").select(
        "chat_id", "genre", (F.col("count") / F.col("n_seen") * F.col("rarity")).alias("weight"))
    # Summed in a fixed order, so that reruns agree to the last digit.
    in_order = F.array_sort(F.collect_list("weight"))
    scores = weights.join(_genre_sets(titles), "genre").groupBy("chat_id", "genres").agg(
        (F.aggregate(in_order, F.lit(0.0), lambda a, w: a + w) / F.sqrt(F.size("genres"))).alias("score"))

    # Sets are taken from the best down until they hold n titles that the chat has not watched.
    sizes = titles.groupBy("genres").agg(F.count(F.lit(1)).alias("size"))
    known = watched.groupBy("chat_id", "genres").agg(F.count(F.lit(1)).alias("known"))
    sets = scores.join(sizes, "genres").join(known, ["chat_id", "genres"], "left").fillna(0, ["known"])
    unseen = F.col("size") - F.col("known")
    up_to = F.sum(unseen).over(Window.partitionBy("chat_id").orderBy(F.desc("score")))
    equal = F.sum(unseen).over(Window.partitionBy("chat_id", "score"))
    sets = sets.withColumn("ahead", up_to - equal).where(F.col("ahead") < n)

    fame = watched.groupBy(KEY).agg(F.count(F.lit(1)).alias("fame"))
    order = [F.desc("fame"), F.col(KEY)]
    famous = titles.join(fame, KEY, "left").fillna(0, ["fame"])
    placed = famous.withColumn("in_set", F.row_number().over(Window.partitionBy("genres").orderBy(*order)))
    found = sets.join(placed, "genres").where(F.col("in_set") <= F.col("known") + n)
    found = found.join(watched.select("chat_id", KEY), ["chat_id", KEY], "left_anti")
    place = F.row_number().over(Window.partitionBy("chat_id").orderBy(F.desc("score"), *order))
    return found.withColumn("place", place).where(F.col("place") <= n).select("chat_id", "place", KEY, "title", "score")
