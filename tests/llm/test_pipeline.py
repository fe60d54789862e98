"""All stages of the corpus pipeline over small, made-up tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

EXTRA = "score string, n_lines double, n_dropped string, items array<int>, column_1 string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnprst") for _ in range(n))


def test_stages_keep_all_columns_and_do_their_work(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    notice = "This notice stands at the end of every one of these pages."
    item = prose(1000, 30)
    # shouting stands for low quality
    texts = [f"{prose(i, 80)}\n{notice}" if i % 4 else prose(i, 80).upper() for i in range(240)]
    texts += [f"{prose(1, 80)}\n{notice}", f"{prose(501, 40)} {item} {prose(502, 40)}", None, "", "two words"]
    docs = [(i, t, len(t or ""), "mine", i / 2, None, [i], "also mine") for i, t in enumerate(texts)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    write(docs, f"doc_id long, text string, n_chars int, {EXTRA}", "documents")
    write([(i, int(i % 4 > 0)) for i in range(240)], "doc_id long, quality int", "labels")
    write([(1, item)], "item_id long, text string", "benchmark")

    left = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    schema, before = left.schema, {d[0]: d for d in docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir).checkpoint()
        rows = {r.doc_id: r for r in left.collect()}
        assert [(f.name, f.dataType) for f in left.schema] == [(f.name, f.dataType) for f in schema]
        assert all(tuple(r)[3:] == before[i][3:] and r.n_chars == len(r.text or "") for i, r in rows.items())
        if name == "quality":
            assert not any(i % 4 == 0 for i in rows if i < 240) and sum(i < 240 for i in rows) > 170
        if name == "line_dedup":
            assert sum(notice in (r.text or "") for r in rows.values()) == 1
        if name == "near_copies":
            assert len({1, 240} & set(rows)) == 1
        if name == "decontamination":
            assert item not in rows[241].text and prose(502, 40) in rows[241].text
    tokens = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in tokens} == set(rows) and all(r.piece_ids for r in tokens if rows[r.doc_id].text)


def test_a_missing_tokenizer_is_noticed_first(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, "no such folder")
