"""Repeated lines against a plain count over all documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from linkhoard.llm import line_dedup
from tests.conftest import data_root

BLANKS = " \t\n\x0b\x0c\r"


def expected(rows):
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < 40 or len(holders[k]) < 5 or max(holders[k]) == doc]
        result.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(result)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_documents(spark, sf):
    root = data_root(sf)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, line_dedup.document_lines(spark, root).collect())) == expected(rows)


def test_text_ids_and_long_texts(spark):
    line = "a line that is long enough to count, number "
    texts = [("d%03d" % i, "\n".join(f"{line}{k}" for k in range(i % 30)) + "\nown") for i in range(200)]
    texts += [("d000", f"{line}1\n{line}1"), ("long", "\n".join(f"{line}{k}" for k in range(30000)))]
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest())
                  for r in got) == expected(texts)
