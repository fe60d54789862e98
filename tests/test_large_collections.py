"""Work stays spread over tasks, and narrow, however large the collection."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkhoard.operators import listing
from linkhoard.plans import collection, tagviews
from linkhoard.sources.tables import Collection

BOOKMARK = "id long, url string, name string, creation_time long, description string"
TAG = "tag_name string, bookmark_id long"


def test_word_typed_often_is_completed_by_many_tasks(spark, scratch_dir):
    names = [f"tag{i:02d}" for i in range(40)]
    spark.createDataFrame([(n, 1) for n in names] + [("private", 2), ("hidden", 2)], TAG) \
         .write.parquet(f"{scratch_dir}/bookmark_tags.parquet")
    inputs = {i: "rust " for i in range(2000)} | {2000: "a tag0", 2001: "tag39", 2002: "none"}
    spark.createDataFrame(list(inputs.items()), "input_id long, input string") \
         .write.parquet(f"{scratch_dir}/autocomplete_inputs.parquet")
    rows = tagviews.tag_autocomplete(spark, scratch_dir).withColumn("task", F.spark_partition_id()).collect()
    want = {(i, n, f"rust {n}") for i in range(2000) for n in names}
    want |= {(2000, n, f"a {n}") for n in names[:10]} | {(2001, "tag39", "tag39")}
    assert len(rows) == len(want) and {(r.input_id, r.tag_name, r.completed) for r in rows} == want
    assert len({r.task for r in rows}) > 4


def test_listings_rank_no_texts(spark, monkeypatch):
    ranked = []
    rank_rows = listing.rank_rows
    monkeypatch.setattr(listing, "rank_rows", lambda df, *a, **k: ranked.append(df.columns) or rank_rows(df, *a, **k))
    bookmarks = spark.createDataFrame([(i, f"u{i}", f"n{i}", i // 2, "text") for i in range(1, 6)], BOOKMARK)
    tags = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 3), ("a", 4), ("private", 4), ("b", 9)], TAG)
    got = listing.listings_by_tag(bookmarks, tags).select("tag_name", "position", "id", "name", "tags").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 3, "n3", ["a", "b"]), ("a", 2, 2, "n2", ["a"]), ("a", 3, 1, "n1", ["a"]),
                                       ("b", 1, 3, "n3", ["a", "b"])]
    assert [sorted(c) for c in ranked] == [["creation_time", "id", "tag_name"]]


def _rows_and_tasks(df):
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return sorted(tuple(r)[:-1] for r in rows), len({r.task for r in rows})


def test_tags_of_a_clean_snapshot_are_spread_over_tasks(spark):
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for limit in limits:                   # as if the tables were large
        spark.conf.set(limit, -1)
    try:
        bookmarks = spark.createDataFrame([(i, f"u{i // 2 if i < 2 else i}", "n", 1, "") for i in range(100)], BOOKMARK)
        tags = spark.createDataFrame([("a", i) for i in range(101)] + [("a", 50), ("", 60)], TAG)
        parts = collection.clean_collection(Collection(bookmarks, tags, spark.createDataFrame([("/tags/a",)], "path string")))
        kept, tasks = _rows_and_tasks(parts["bookmark_tags"][0].select("tag_name", "bookmark_id"))
        bad = sorted(map(tuple, parts["bookmark_tags"][1].collect()))
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    assert kept == [("a", i) for i in range(2, 100)]
    assert bad == [("", 60, "empty tag"), ("a", 0, "no bookmark"), ("a", 1, "no bookmark"), ("a", 50, "repeated pair"),
                   ("a", 100, "no bookmark")]
    assert tasks > 4
