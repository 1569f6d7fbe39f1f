"""Recommendations against plain Python over every chat and title."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log, sqrt

import pytest

from tests.conftest import tables
from titlewave.operators import interests


def _genres(text):
    return {g.strip(" ") for g in (text or "").split(",")} - {""}


def _ranked(catalog, history, n):
    """Every unwatched title scored for every chat."""
    titles = {r.show_id: _genres(r.listed_in) for r in catalog if _genres(r.listed_in)}
    watched = defaultdict(set)
    for v in history:
        if v.show_id in titles:
            watched[v.chat_id].add(v.show_id)
    count = Counter(g for gs in titles.values() for g in gs)
    fame = Counter(t for seen in watched.values() for t in seen)
    out = {}
    for chat, seen in watched.items():
        likes = Counter(g for t in seen for g in titles[t])
        weight = {g: k / len(seen) * log((len(titles) + 1) / count[g]) for g, k in likes.items()}
        score = {t: sum(weight.get(g, 0) for g in gs) / sqrt(len(gs)) for t, gs in titles.items() if t not in seen and gs & set(weight)}
        best = sorted(score, key=lambda t: (-round(score[t], 9), -fame[t], t))[:n]
        out[chat] = [(t, round(score[t], 9)) for t in best]
    return out


def test_many_watched_titles_leave_room_for_others(spark):
    """A made-up chat has watched nearly all of its genre; the rest comes from the next best one."""
    catalog = spark.createDataFrame([(f"s{i}", f"t{i}", "A" if i < 30 else "A, B" if i < 33 else None) for i in range(40)],
                                    "show_id string, title string, listed_in string")
    history = spark.createDataFrame([(1, f"s{i}") for i in range(28)] * 2 + [(2, None), (3, "s39"), (3, "gone")], "chat_id long, show_id string")
    got = interests.recommend(catalog, history, 4).orderBy("place").collect()
    assert [(r.chat_id, r.show_id) for r in got] == [(1, "s28"), (1, "s29"), (1, "s30"), (1, "s31")]
    assert interests.recommend(catalog, history.limit(0)).isEmpty()
