"""The corpus pipeline, stage by stage, on tables that the test builds."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_on_what_is_left(spark, tmp_path):
    # made-up texts: insults, copies, near copies, empty and missing texts, and ordinary ones
    rng = random.Random(4)
    words = [a + b for a in ("ba", "lo", "mi", "tu", "re") for b in ("na", "ro", "ki", "su", "pe")]
    plain = lambda: rng.choices(words, k=120)
    texts = {i: " ".join(plain()) for i in range(240)}
    toxic = set(range(0, 240, 6))
    for i in toxic:
        texts[i] = " ".join(rng.sample(texts[i].split() + ["VILE!", "NASTY!", "AWFUL!"] * 4, 132))
    texts |= {300: texts[1], 301: texts[1] + "  ", 302: texts[7] + " more", 303: None, 304: ""}
    folder = str(tmp_path)
    docs = [(i, t, "en", ("web", None)[i % 2], len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(0, 240) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    left, held = [], docs
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, held, folder).write.parquet(f"{folder}/stage-{place}")
        held = spark.read.parquet(f"{folder}/stage-{place}")
        if place < len(corpus_pipeline.STAGES) - 1:
            assert held.columns == docs.columns, name
        left.append({r.doc_id for r in held.select("doc_id").collect()})
    clean = set(texts) - toxic
    assert len(left[0] & toxic) <= 4 and len(clean - left[0]) <= 4
    assert left[1] <= left[0] and len(left[1] & {1, 300, 301}) == 1 and len(left[1] & {303, 304}) <= 1
    assert left[2] <= left[1] and len(left[2] & {7, 302}) <= 1 and len(left[1] - left[2]) <= 2
    assert left[4] == left[3] <= left[2]
