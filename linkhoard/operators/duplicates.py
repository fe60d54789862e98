"""Merging bookmarks that store one link under different spellings of its url."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkhoard.functions.text import ascii_fold
from linkhoard.operators.tagevents import ADD, DONE, apply_tag_ops


def link_of(url: str) -> Column:
    """The url with scheme and host in lower case and without a slash at its end."""
    head = F.regexp_extract(url, "(?s)^.*?://[^/?#]*", 0)
    return F.regexp_replace(F.concat(ascii_fold(head), F.expr(f"substring({url}, length(regexp_extract("
                                                              f"{url}, '(?s)^.*?://[^/?#]*', 0)) + 1)")), r"/\z", "")


def merge_spellings(bookmarks: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(merged, new_bookmarks, new_tags)``; ``merged`` has ``id`` and ``kept_id``.

    The lowest id of a link stays and gains the others' tags, in the order of
    their ids.  Only ``done`` and ``todo`` depend on order, and ``done`` comes
    first within a bookmark.
    """
    linked = bookmarks.select("id", link_of("url").alias("link"))
    kept = linked.groupBy("link").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    merged = linked.join(kept, "link").where("id != kept_id").select("id", "kept_id")
    moved = tags.join(merged, F.col("bookmark_id") == F.col("id"))
    ops = moved.select(F.col("kept_id").alias("bookmark_id"), "tag_name", F.lit(ADD).alias("op"),
                       F.array("id", (F.col("tag_name") > DONE).cast("long")).alias("o"))
    left = tags.join(merged.select(F.col("id").alias("bookmark_id")), "bookmark_id", "left_anti")
    gaining = merged.select(F.col("kept_id").alias("bookmark_id")).distinct()
    new_tags = left.join(gaining, "bookmark_id", "left_anti").select("tag_name", "bookmark_id") \
                   .unionByName(apply_tag_ops(left.join(gaining, "bookmark_id", "left_semi"), ops))
    return merged, bookmarks.join(merged, "id", "left_anti"), new_tags
