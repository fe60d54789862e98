"""Corpus operators against brute force, the tokenizer itself, or held-out labels, on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from linkhoard.llm import (decontamination, license_scan, line_dedup, ngram_join, piece_encoding,
                           quality, sharding, token_counts, toxicity, vector_dedup)

SCHEMA = "doc_id long, text string, lang string, score string, n_lines string"


def documents(spark, texts, first=1):
    """Rows with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(texts, first)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnprst") for _ in range(n))


def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, piece_encoding.MODEL) if folder else pytest.skip("TOKENIZER_DIR is not set")


def test_passages_are_found_and_cut(spark):
    item = prose(1, 14)
    items = spark.createDataFrame([(7, item), (7, item), (8, "Two words"), (9, None), (None, "zz yy xx")],
                                  "item_id long, text string")
    docs = documents(spark, [f"héllo {item.upper()} end", None, "", "two, WORDS two", "zz yy xx",
                             " ".join(item.split()[:9])])
    rows = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, rows[i]["items"]) for i in range(1, 7)] == [
        (16, 14, ["7"]), (0, 0, []), (0, 0, []), (3, 2, ["8"]), (3, 3, []), (9, 0, [])]
    span = rows[1].spans[0]
    assert (span.start, span.end) == (6, 6 + len(item))
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, items).collect()}
    assert cut[1] == "héllo \n end" and cut[2] is None and cut[6] == " ".join(item.split()[:9])
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in decontamination.find_passages(docs, items.limit(0)).collect()} == {0}


def test_repeated_lines_stay_in_the_largest_document(spark):
    line = "This line is long enough to count as one of many."
    docs = documents(spark, [f"a\n {line}\t\nb"] * 3 + [line.upper(), f"{line}\n{line}", None, ""])
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [(rows[i].text, rows[i].n_lines, rows[i].n_dropped) for i in range(1, 8)] == [
        *[("a\nb", 3, 1)] * 3, ("", 1, 1), (f"{line}\n{line}", 2, 0), (None, 1, 0), ("", 1, 0)]
    few = line_dedup.drop_repeated_lines(docs.where("doc_id > 1"))
    assert few.agg({"n_dropped": "sum"}).first()[0] == 0
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_near_copies_share_a_component(spark):
    rng, texts = random.Random(3), [None, "", "one", "ONE", "one two"]
    for seed in range(12):
        words = prose(seed, 60 + seed).split()
        for _ in range(4):
            words = words[:]
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = [frozenset(tuple(w[a:a + 3]) for a in range(max(1, len(w) - 2))) if w else frozenset()
            for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:                                  # spread the smallest index over the links
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = ngram_join.similar_documents(documents(spark, texts, 0), size=3, percent=90).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == \
        {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_vectors_link_by_cosine_within_a_label(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.05).tolist(), i % 2) for i in range(400)]
    rows += [(400, rows[0][1], 0), (401, rows[0][1], None), (402, [0.0] * 16, 0), (403, None, 0),
             (404, [float("nan")] * 16, 0), (405, [1.0, None], 0), (406, [2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = np.float32([r[1] for r in rows[:401]]).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:401]])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(table).collect()}
    assert [got[i].n_links for i in range(401)] == (links.sum(axis=1) - 1).tolist()
    assert got[400].component_id == got[0].component_id == 0
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(401, 407))


def test_rare_links_between_large_shards_are_found():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3, 64))[rng.integers(0, 3, 8000)] + 0.25 * rng.normal(size=(8000, 64))
    own, others = vectors[:4000].astype(np.float32), vectors[4000:].astype(np.float32)
    near = own[rng.choice(4000, 300, False)]
    others[rng.choice(4000, 300, False)] = near + 0.15 * near.std(axis=1, keepdims=True) * rng.normal(size=near.shape)
    a, b = (x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True) for x in (own, others))
    links = a @ b.T >= 0.98
    found = vector_dedup._links(vector_dedup.SmallWorld(others), own, 0.98)
    assert not (found & ~links).any() and found.sum() >= 0.98 * links.sum() > 0


def test_pieces_equal_those_of_the_tokenizer(spark):
    texts = [None, "", " ", "  two  blanks\n", "naïve 日本 😀\x00", "a" * 300, prose(5, 200), "=== --- ..."]
    docs, path = documents(spark, texts), model_file()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = [model.encode(t or "") for t in texts]
    encoded = piece_encoding.encode_documents(docs, path)
    rows = piece_encoding.decode_documents(encoded, path).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows] == want
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    counts = token_counts.count_tokens(docs, path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counts] == [len(x) for x in want]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 1009
    placed = sharding.assign_shards(documents(spark, ["a", None, "a"]), ["text"], names, 1009).collect()
    assert placed[0].shard == placed[2].shard and len(placed) == 3
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_notices_are_found_in_any_place(spark):
    notice = dict(license_scan.NOTICES)["MPL-2.0"]
    docs = documents(spark, [f"{prose(i, i)}\n{notice}. {prose(9, 30)}" for i in range(12)]
                     + [None, "", "mit", prose(4, 300)])
    found = [[m.license for m in r.notices] for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert found == [["MPL-2.0"]] * 12 + [[]] * 4


def test_notices_of_one_family_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
           "as published by the Free Software Foundation; either version {} of the License, or any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met: 1. Redistributions of source code must retain the "
           "above copyright notice. {} THIS SOFTWARE IS PROVIDED BY THE AUTHOR AS IS")
    third = "3. Neither the name of the author may be used to endorse or promote products."
    creative = "This work is licensed under a Creative Commons Attribution{} International License."
    expected = {
        gnu.format("program", "General Public License", 2): ["GPL-2.0"],
        gnu.format("program", "General Public License", 3): ["GPL-3.0"],
        gnu.format("program", "Affero General Public License", 3): ["AGPL-3.0"],
        gnu.format("library", "Lesser General Public License", 2.1): ["LGPL-2.1"],
        gnu.format("program", "General Public License", 2) + "\n"
        + gnu.format("library", "Lesser General Public License", 3): ["GPL-2.0", "LGPL-3.0"],
        "It is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "It is released under the GNU General Public License.": ["GPL"],
        "you can redistribute it and/or modify it under the terms of our own contract": [],
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format(third): ["BSD-3-Clause"],
        creative.format(" 4.0"): ["CC-BY-4.0"],
        creative.format("-ShareAlike 4.0"): ["CC-BY-SA-4.0"],
        creative.format("-NonCommercial-NoDerivatives 3.0"): ["CC-BY-NC-ND-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "The author has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under the Apache License, Version 2.0": ["Apache-2.0"],
        "Released under the MIT License.": ["MIT"],
    }
    docs = documents(spark, [f"{prose(i, 9)}\n{text}\n{prose(i, 9)}" for i, text in enumerate(expected)])
    rows = license_scan.scan_licenses(docs).orderBy("doc_id").collect()
    assert dict(zip(expected, [[m.license for m in r.notices] for r in rows])) == expected


def test_classifiers_learn_from_examples(spark):
    # invented texts: shouting stands for low quality, "grumble" for an insult
    texts = [prose(i, 40) for i in range(480)]
    texts = [t.upper() if i % 4 == 0 else t for i, t in enumerate(texts)]
    texts = [f"grumble {t} grumble {t[:20]} grumble" if i % 3 == 0 else t for i, t in enumerate(texts)] + [None, ""]
    docs = documents(spark, texts, 0)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0)) for i in range(400)]
                                   + [(1, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    rows = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 4 > 0) for r in rows if 400 <= r.doc_id < 480]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 482
    rows = toxicity.score_toxicity(docs, *toxicity.train_toxicity(docs, labels)).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 3 == 0) for r in rows if 400 <= r.doc_id < 480]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 482
    assert toxicity.score_toxicity(docs, *toxicity.train_toxicity(docs, labels.limit(0))).count() == 482


def test_toxicity_learns_from_every_labelled_document(spark):
    """A word of only 60 among 7,000 toxic texts counts, whichever ids hold them (texts made up for the test)."""
    ids = [r.id for r in spark.range(14_000).orderBy(F.xxhash64("id")).collect()]
    rng = random.Random(5)
    marks = {i: "snarl" if k >= 13_880 else "grumble" for k, i in enumerate(ids) if k % 2}
    docs = spark.createDataFrame([(i, f"{prose(i, 5)} {marks.get(i, '')} {prose(rng.random(), 5)}", "en") for i in ids],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i in marks)) for i in ids], "doc_id long, toxic int")
    unseen = documents(spark, [f"{prose(-i, 5)} snarl {prose(-i - 99, 5)}" for i in range(1, 40)])
    model = toxicity.train_toxicity(docs, labels)
    assert toxicity.score_toxicity(unseen, *model).where("score > 0.5").count() > 35
