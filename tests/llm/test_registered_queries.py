"""The queries over whole tables, against plain Python on small tables that the tests build."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from titlewave.llm import queries, secret_tags, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, nulls and odd sources; labels; and pages with copies, in Parquet."""
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [None, "", " ", "one two", "one  two", "onetwo", "a b c", "x " * 400, "x " * 400, "é 🙂", "one\ttwo\n"]
    docs = [(i, texts[i % len(texts)] if i < 33 else f"text number {i} " * (i % 7 + 1), ("en", "de", None)[i % 3],
             ("web", "books", None, "code", "é")[i % 5], i) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 9 == 0)) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    html = [None, "", "<p>short</p>", "<p>long</p>" * 200, "<b>é</b>" * 300]
    pages = [(i, f"http://example.org/{i}", html[i % 5] if i < 20 else f"<i>{i}</i>" * 300) for i in range(30)]
    pages += [(None, None, html[3]), (3, "http://example.org/3", html[3])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def _docs(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def test_copies_keep_the_longest_text(spark, folder):
    groups = {}
    for r in _docs(spark, folder):
        groups.setdefault("".join(WORD.findall(r["text"] or "")), []).append((-len(r["text"] or ""), r["doc_id"]))
    expected = {i: (min(rows)[1], len(rows), i == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
                for text, rows in groups.items() for _, i in rows}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_copy_groups(spark, folder).collect()}
    assert found == expected


def test_mix_follows_the_weights(spark, folder):
    sizes, totals = {}, {}
    for r in _docs(spark, folder):
        sizes[r["doc_id"]] = n = len(WORD.findall(r["text"] or ""))
        totals[r["source"]] = totals.get(r["source"], 0) + n
    order = sorted(totals, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, targets, open_ = 1.5 * sum(totals.values()), {}, set(order)
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * totals[s]}
        targets |= {s: 2.0 * totals[s] for s in full} if full else share
        left -= sum(2 * totals[s] for s in full)
        open_ = open_ - full if full else set()
    rows = queries.mixed_sources(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == sizes
    for r in rows:
        assert r.source_size == totals[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
    for source in order:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 2 * max(r["size"] for r in mine)
    assert rows == queries.mixed_sources(spark, folder).collect()


def test_pages_come_back_from_the_archives(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    payloads = [(r.page_id, (r.html or "").encode()) for r in pages]
    last = {}
    for i, payload in payloads:
        if len(payload) >= 1000:
            last[payload] = max(last.get(payload, -1), -1 if i is None else i)
    expected = sorted(((i, len(p), hashlib.sha1(p).hexdigest(), "revisit" if last.get(p, i) != i else "response",
                        last[p] if last.get(p, i) != i else None) for i, p in payloads), key=repr)
    found = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, found.collect()), key=repr) == expected


def test_archives_from_elsewhere_are_read():
    # a made-up archive with headers in another case and without blanks behind the colons
    record = b"WARC/1.0\r\nwarc-type:response\r\nWarc-Date: 2020-01-01T00:00:00Z\r\ncontent-length:5\r\n\r\nhello\r\n\r\n"
    records = [r for r, _ in warc.read_records(pa.BufferReader(gzip.compress(record * 2)))]
    assert [(r.headers["warc-type"], r.block) for r in records] == [("response", b"hello")] * 2
    assert b"WARC-Date: " in warc.page_record(1, "u", b"", None)


def test_folds_and_columns_of_the_classifiers(spark, folder):
    for query, folds, held, column in ((queries.quality_of_texts, 3, 1, "predicted"), (queries.toxicity_of_texts, 5, 0, "predicted"),
                                       (queries.language_of_texts, 4, 2, "lang_pred")):
        rows = query(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % folds == held for i in range(60)}
        assert all(0 <= r.score <= 1 for r in rows)
        if column == "predicted":
            assert all(r.predicted == int(r.score >= 0.5) for r in rows)
        else:
            assert {r.lang_pred for r in rows} <= {"en", "de", "und"} and [r for r in rows if r.doc_id == 0][0].lang_pred == "und"


def test_secrets_without_a_pattern_are_tagged(spark):
    # all credentials and addresses are made up for this test
    words = "the house and garden with this tree stand near a river".split()
    filler = lambda i: " ".join(words[(i + j * j) % len(words)] for j in range(20))
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'{filler(i)} token = "{digest(i)}" {filler(i + 3)}' if i % 2 else f"{filler(i)} 10.0.{i % 250}.7 on 2024-05-{i % 28 + 1:02} {filler(i)}")
            for i in range(400)]
    rows += [(1000, f"{filler(1)} Zx8Qk2LmP9vTr4WsB7hd {filler(2)}"), (1001, f"{filler(1)} 192.168.10.14 {filler(2)}"),
             (1002, "Qm7Xr2KpL9wTz4VsB8ng " + filler(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_tags.find_secrets(docs).select("doc_id", F.explode("spans").alias("s")).where("s.kind = 'tagged'")
    assert {r.doc_id for r in found.collect()} == {1000, 1002}
