"""Searches without an SQL statement equal brute-force Python over the same rows."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

import replay
from conftest import data_root
from linkhoard.operators.search import near
from linkhoard.plans import search


def _rows(root, table):
    con = duckdb.connect()
    res = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def test_highlight_and_near(spark):
    root = data_root("sf0.01")
    books = _rows(root, "bookmarks")
    got = {r.id: (r.name, r.description) for r in search.search_highlight(spark, root).collect()}
    want = {b["id"]: (replay.highlight(b["name"], ["quel", "ellu"]),
                      replay.highlight(b["description"], ["quel", "ellu"]))
            for b in books if replay.phrase_hit(b, "quel") or replay.phrase_hit(b, "ellu")}
    assert got == want
    got = {r.id for r in search.search_near(spark, root).collect()}
    assert got == {b["id"] for b in books if replay.near_hit(b, "quel", "lum", 10)}


def test_near_takes_any_number_of_phrases(spark):
    rows = [(1, "one two three", ""), (2, "three ONE two", ""), (3, "one two", "three"),
            (4, "one two, and much later three", ""), (5, "one", None), (6, None, "two")]
    table = spark.createDataFrame(rows, "id long, name string, description string").withColumn("url", F.lit(""))
    for phrases, n, want in ((["one", "two", "three"], 10, {1, 2}), (["one", "two", "three"], 7, {1, 2}),
                             (["one", "two", "three"], 6, set()), (["One"], 10, {1, 2, 3, 4, 5}),
                             (["two", "one"], 3, {1, 2, 3, 4}), (["one", "one"], 0, {1, 2, 3, 4, 5}),
                             ([], 10, set()), (["one", "tw"], 10, set())):
        assert {r.id for r in table.where(near(phrases, n)).collect()} == want, (phrases, n)


@pytest.mark.parametrize("text", ["quel lum", "be", "50%", "a_c", "example.com", "zzzqqq",
                                  "RUB LOLUM QUELL", '"ka lo"', "o'reilly", "  rugraren  "])
def test_text_search(spark, text):
    root = data_root("sf0.01")
    books = sorted(_rows(root, "bookmarks"), key=lambda r: (-r["creation_time"], -r["id"]))
    rows = search.search_text(spark, root, text=text).collect()
    got = {r.id: (r.matched_by, r.name, r.description) for r in rows}
    assert got == replay.text_search(books, text)
    ranked = [r.id for r in sorted(rows, key=lambda r: r.position)]
    assert ranked == [b["id"] for b in books if b["id"] in got]
