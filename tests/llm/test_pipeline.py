"""Every stage of the corpus pipeline on texts that the test makes up, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLASHING = ["quality", "cut", "new_text", "leaks", "spans", "ids", "n_tokens", "round_trip", "text_sha256", "encoded", "dropped", "turn"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(6)
    letters = "abcdefghijklmnop"
    prose = lambda n: " ".join("".join(pick.choices(letters, k=6)) for _ in range(n))
    shared, leaked = prose(60), prose(12)
    texts = {
        0: prose(80), 1: f"{prose(70)} {shared} {prose(70)}", 2: f"{prose(90)} {shared} {prose(70)}",
        3: f"{prose(60)} {leaked} {prose(60)}", 4: "too short", 5: "again and " * 90, 6: None, 7: "",
    }
    rows = [(i, t) for i, t in texts.items()] + [(8, texts[0]), (9, texts[0] + " end"), (0, texts[0]), (None, prose(80))]
    rows.append((10, prose(190_000)))  # over a megabyte
    columns = ", ".join(f"{c} string" for c in CLASHING)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), *CLASHING) for i, t in rows],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {columns}")
    path = str(tmp_path_factory.mktemp("tables"))
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, shared, leaked, docs


def test_stages_act_on_what_the_one_before_kept(spark, folder):
    path, texts, shared, leaked, docs = folder
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "stage")
        assert docs.columns == folder[-1].columns, name
        kept[name] = docs.collect()
        assert all(r.n_chars == len(r.text or "") for r in kept[name]), name
    ids = {name: sorted((r.doc_id for r in rows), key=str) for name, rows in kept.items()}
    assert ids["quality rules"] == [0, 0, 1, 10, 2, 3, 8, 9, None]
    assert ids["near-copies"] == ids["benchmark passages"] == [0, 1, 10, 2, 3, None]
    after = {r.doc_id: r.text for r in kept["benchmark passages"]}
    assert after[1] == texts[1] and shared not in after[2] and after[2].startswith(texts[2][:500])
    assert leaked not in after[3] and len(after[3].split()) == 120


def test_whole_run_and_every_stage_on_odd_and_empty_tables(spark, folder):
    path, *_, docs = folder
    result = corpus_pipeline.run(spark, path)
    assert result.count() == 6 and result.where("round_trip_").count() == 6
    assert {"ids", "ids_", "n_tokens", "n_tokens_", "text_sha256"} <= set(result.columns)
    odd = docs.where("doc_id in (4, 6, 7) or doc_id is null")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), path).count() == 0, name
        assert stage(spark, odd, path).count() == (1 if name == "quality rules" else 4), name
