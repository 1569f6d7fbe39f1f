"""The filter audit, the line index and the manifest against plain Python over whole tables and odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from titlewave.llm import filter_audit, manifest, queries, repeated_lines
from titlewave.llm.cuckoo import CuckooFilter

SPACES = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, tree string, part string"
LONG = "a line that is long enough to count"
ODD = [(1, None, "a"), (2, "", "a"), (3, " \n ", None), (4, f"{LONG}\nx", ""), (5, f"  {LONG.upper()}\t\n\n{LONG}", "a"),
       (6, f"{LONG}\r\ny", "b"), (7, "word " * 60_000, "b"), (8, "é 中 🙂" * 9, "b"), (9, "One two $3", "a"), (10, "One two $3", "b")]


def _write(folder, spark, rows, labels=()):
    """A folder of tables from hand-written rows, with extra columns whose names the operators also use."""
    full = [(i, t, None if i == 8 else "fr" if i and i % 3 else "en", s, None if i == 9 else i, "x", "x", "x") for i, t, s in rows]
    spark.createDataFrame(full, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made", "empty"])
def folder(request, spark, tmp_path_factory):
    if request.param == "made":
        return _write(tmp_path_factory.mktemp("made"), spark, ODD, [(4, 1, 0), (5, None, 1), (10, 1, 1), (99, 1, 1)])
    if request.param == "empty":
        return _write(tmp_path_factory.mktemp("empty"), spark, [])
    return tables(request.param)


def _documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def _words(text):
    return text.translate({ord(c): " " for c in SPACES}).split(" ")


def _failures(docs):
    """Failed filters of every document, found one by one."""
    first = {}
    for d in docs:
        first[d.text or ""] = min(first.get(d.text or "", d.doc_id), d.doc_id)
    for d in docs:
        text = d.text or ""
        words = [w for w in _words(text) if w]
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": first[text] < d.doc_id}
        yield d, "".join(f for f in fails if fails[f])


def test_audit_equals_running_every_order(spark, folder):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    groups = defaultdict(Counter)
    for d, fails in _failures(_documents(spark, folder)):
        known = labels.get(d.doc_id)
        groups[d.source or ""][fails, bool(known and known.quality == 1), bool(known and known.toxic == 1)] += 1
    want, shapley = {}, Counter()
    for part, docs in groups.items():
        for order in permutations("ABCDE"):
            left = dict(docs)
            for step, f in enumerate(order, 1):
                out = {k: n for k, n in left.items() if f in k[0]}
                left = {k: n for k, n in left.items() if f not in k[0]}
                removed = sum(out.values())
                shapley[part, f] += removed
                want[part, "".join(order), step] = (
                    sum(left.values()), removed, sum(n for k, n in docs.items() if f in k[0]) - removed,
                    sum(n for k, n in docs.items() if k[0] == f),
                    sum(n for k, n in out.items() if k[1]), sum(n for k, n in out.items() if k[2]))
    found = queries.filter_audit_of_texts(spark, folder).collect()
    assert len(found) == len(want) == len(groups) * 600
    for r in found:
        assert tuple(r)[3:9] == want[tuple(r)[:3]]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_audit_takes_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "x", "s"), (None, "x", "s"), (1, "x", "s"), (1, "x", "s"), (2, "x", "s")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step <= 2").orderBy("step").collect()
    assert [(r.kept, r.removed, r.good_lost, r.toxic_lost) for r in first] == [(4, 1, 0, 0), (0, 4, 2, 2)]


def _cleaned(docs):
    """Texts without repeated lines, from whole lists of who holds which key."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    holders = defaultdict(set)
    for d in docs:
        for line in (d.text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(d.doc_id)
    for d in docs:
        lines = (d.text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == d.doc_id]
        yield d.doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()


def test_repeated_lines_equal_whole_lists(spark, folder):
    want = sorted(_cleaned(_documents(spark, folder)))
    assert sorted(map(tuple, queries.texts_without_repeated_lines(spark, folder).collect())) == want
    if folder == tables("sf0.001"):
        assert sum(w[2] for w in want) > 0


def test_removed_documents_leave_no_trace(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    part = F.col("doc_id") % 4
    whole = repeated_lines.LineIndex.of(docs.where(part < 2)).add(docs.where(part > 0))
    less = whole.remove(docs.where(part == 3).select("doc_id"))
    for index, held in ((whole, docs), (less, docs.where(part != 3))):
        plain = repeated_lines.without_repeated_lines(held)
        got = index.clean(held)
        assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()
        assert sorted(map(tuple, index.repeated.collect())) == sorted(map(tuple, repeated_lines.LineIndex.of(held).repeated.collect()))


def test_lines_without_screening_come_out_alike(spark, monkeypatch):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    screened = sorted(map(tuple, repeated_lines.without_repeated_lines(docs).collect()), key=lambda r: r[0])
    monkeypatch.setattr(repeated_lines, "FILTER_BYTES", 0)
    assert screened == sorted(map(tuple, repeated_lines.without_repeated_lines(docs).collect()), key=lambda r: r[0])


def test_cuckoo_filters_keep_what_is_added_and_forget_what_is_removed():
    keys = np.random.default_rng(5).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    held = CuckooFilter.sized(400)  # far too small, so layers are added
    held.add(keys[:2000])
    assert len(held.table) > 1 and held.holds(keys[:2000]).all()
    assert held.holds(keys[2000:]).mean() < 0.02
    held.remove(keys[:1000])
    again = CuckooFilter.from_bytes(held.to_bytes(), held.mask + 1)
    assert again.holds(keys[1000:2000]).all() and again.holds(keys[:1000]).mean() < 0.02
    again.remove(keys[1000:2000])
    assert not again.table.any()


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root of a list of digests, and each one's siblings, by climbing level by level."""
    proofs, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, group in enumerate(groups):
            for leaf in group:
                proofs[leaf] += nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [_digest("".join(p)) for p in pairs]
    return nodes[0], proofs


def _leaf(row):
    values = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("run", [4, 4096])
def test_manifest_equals_climbing_the_whole_tree(spark, folder, run, monkeypatch):
    monkeypatch.setattr(manifest, "RUN", run)
    by_lang = defaultdict(list)
    for d in sorted(_documents(spark, folder), key=lambda d: d.doc_id):
        by_lang[d.lang].append(d)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: _tree([_leaf(d) for d in by_lang[x]]) for x in langs}
    if langs:
        root, above = _tree([trees[x][0] for x in langs])
    want = {}
    for x, outer in zip(langs, above if langs else ()):
        for d, inner in zip(by_lang[x], trees[x][1]):
            altered = crc32(str(d.doc_id).encode()) % 7 == 0 and d.n_chars is not None
            want[d.doc_id] = (_leaf(d), trees[x][0], root, _digest(inner + outer), not altered)
    found = queries.manifest_proofs(spark, folder).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == want
    assert len(found) == len(want) and all((r.folded_root == r.root) == r.verified for r in found)


def test_nodes_stand_where_subtree_sizes_say():
    rng = random.Random(1)
    for n in [*range(1, 20), 33, 63, 64]:
        leaves, levels = [str(rng.random()) for _ in range(n)], manifest.height(n)
        log, nodes = manifest.write_log(leaves, levels), leaves
        for level in range(levels + 1):
            assert nodes == [log[manifest.log_position(level, i, n, levels)] for i in range(len(nodes))]
            nodes = [manifest.join_digests("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]


def test_manifest_orders_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (1, None)], "doc_id long, text string").select(
        "*", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(1).alias("n_chars"))
    roots = [manifest.prove_rows(d).select("root", manifest.folded("leaf")).distinct().collect() for d in (docs, docs.orderBy("text"))]
    assert len(roots[0]) == 1 and roots[0] == roots[1] and roots[0][0][0] == roots[0][0][1]
