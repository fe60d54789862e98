"""Hand-built rows for the collection's quirks, run through the operators directly.

All names, urls and tags below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import replay
from linkhoard.functions.text import trigram_sql
from linkhoard.operators import  listing, search, tagsets
from linkhoard.operators.ranking import newest_first, rank_rows

B = "id long, url string, name string, creation_time long, description string"
T = "tag_name string, bookmark_id long"


def _b(spark, rows):
    return spark.createDataFrame(rows, B)


def _t(spark, rows):
    return spark.createDataFrame(rows, T)


def test_ties_broken_by_id(spark):
    b = _b(spark, [(1, "u1", "a", 5, ""), (2, "u2", "b", 5, ""), (3, "u3", "c", 5, "")])
    t = _t(spark, [])
    page0 = listing.visible_page(b, t, 0, 2).orderBy("position").collect()
    page1 = listing.visible_page(b, t, 1, 2).orderBy("position").collect()
    assert [r.id for r in page0] == [3, 2] and [r.id for r in page1] == [1]


def test_quotes_commas_and_case_in_tags(spark):
    b = _b(spark, [(1, "u1", "a", 1, ""), (2, "u2", "b", 2, "")])
    t = _t(spark, [("o'reilly", 1), ("a,b", 1), ("rust", 2), ("Rust", 2)])
    assert tagsets.with_tags(b, t).orderBy("id").collect()[0].tags == ["a,b", "o'reilly"]
    ids = search.holders_of_all(t, ["o'reilly"]).collect()
    assert [r.bookmark_id for r in ids] == [1]
    assert tagsets.with_tags(b, t).orderBy("id").collect()[1].tags == ["Rust", "rust"]


def test_windows_step_over_whole_characters(spark):
    row = spark.createDataFrame([("a\U0001F600bc",)], "t string").selectExpr(trigram_sql("t")).first()
    assert sorted(row[0]) == ["a\U0001F600b", "\U0001F600bc"]


def test_search_rules(spark):
    """LIKE folds ASCII only and keeps wildcards; full text needs three characters."""
    b = _b(spark, [(1, "u1", "ABC", 1, ""), (2, "u2", "É", 2, ""), (3, "u3", "xAbcdefx", 3, "")])
    for text, want in [("ab", {1, 3}), ("a_c", {1, 3}), ("é", set())]:
        got = {r.id for r in search.text_search(b, text).collect()}
        assert got == want, text
    marked = search.highlighted(b.where("id = 3"), search.sql_array(["abcd", "cdef"])).collect()
    assert marked[0].name == "x<mark>Abcdef</mark>x"


def test_rank_rows_splits_hot_group(spark):
    """A group holding most rows is ranked across partitions and matches row_number."""
    from pyspark.sql import Window
    rows = [(i, "hot" if i % 10 else f"g{i % 7}", i // 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, creation_time long")
    got = rank_rows(df, newest_first(), group=["g"], num_partitions=16)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(*newest_first())))
    assert sorted(got.select("id", "position").collect()) == \
        sorted(want.select("id", "position").collect())


def test_search_can_leave_out_private(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from linkhoard.plans import search as search_jobs
    everything = {r.id for r in search_jobs.search_phrase(spark, root).collect()}
    public = {r.id for r in search_jobs.search_phrase(spark, root, include_private=False).collect()}
    hidden = {r.bookmark_id for r in spark.read.parquet(f"{root}/bookmark_tags.parquet")
              .where("tag_name = 'private'").collect()}
    assert public == everything - hidden and everything & hidden
