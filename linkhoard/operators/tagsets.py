"""Tag sets, the private rule and the bookmark-with-tags row shape.

Tags stay in long form, one ``(tag_name, bookmark_id)`` row each; these
operators give the array form and the visibility rule:

* a bookmark is *private* when it has the exact tag ``private``
  (``Private`` and ``privateer`` are ordinary tags);
* a bookmark's tags are its distinct tag names sorted by code point (Spark
  orders strings by UTF-8 bytes, which is code-point order), an empty array
  when it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkhoard.schemas import ROW_COLUMNS

# The exact tag that hides a bookmark from listings and counts.
PRIVATE = "private"


def empty_tags():
    """An empty ``array<string>`` literal for untagged bookmarks."""
    return F.array().cast("array<string>")


def tag_sets(tags: DataFrame) -> DataFrame:
    """``(bookmark_id, tags)`` for every bookmark id present in the tag table.

    ``collect_set`` aggregates partially before the shuffle, so a bookmark
    with very many tag rows is combined map-side.
    """
    return (tags.groupBy("bookmark_id")
                .agg(F.sort_array(F.collect_set("tag_name")).alias("tags")))


def tag_summary(tags: DataFrame) -> DataFrame:
    """``(bookmark_id, tags, is_private)``: one pass gives both the set and the flag."""
    return (tags.groupBy("bookmark_id")
                .agg(F.sort_array(F.collect_set("tag_name")).alias("tags"),
                     F.max(F.col("tag_name") == PRIVATE).alias("is_private")))


def private_ids(tags: DataFrame) -> DataFrame:
    """Distinct ids carrying the exact tag ``private`` (orphans included)."""
    return tags.where(F.col("tag_name") == PRIVATE).select("bookmark_id").distinct()


def visible(df: DataFrame, tags: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose id is not private: an anti join on the private ids.

    Written as ``left_anti`` rather than ``NOT IN``: ids are never null, and
    a null-aware anti join would force a broadcast of the private ids.
    """
    priv = private_ids(tags)
    return df.join(priv, df[id_col] == priv["bookmark_id"], "left_anti")


def has_tag(df: DataFrame, tags: DataFrame, tag: str, id_col: str = "id") -> DataFrame:
    """Rows whose id carries ``tag`` exactly (semi join)."""
    holders = tags.where(F.col("tag_name") == F.lit(tag)).select("bookmark_id")
    return df.join(holders, df[id_col] == holders["bookmark_id"], "left_semi")


def with_tags(bookmarks: DataFrame, tags: DataFrame) -> DataFrame:
    """Every bookmark with its sorted tag set; untagged rows get ``[]``.

    The aggregate is hash-partitioned by ``bookmark_id``; the join reuses that
    partitioning and shuffles only the bookmark side.
    """
    sets = tag_sets(tags)
    joined = bookmarks.join(sets, bookmarks["id"] == sets["bookmark_id"], "left")
    return joined.select(*ROW_COLUMNS[:-1], F.coalesce("tags", empty_tags()).alias("tags"))


def with_tags_and_privacy(bookmarks: DataFrame, tags: DataFrame) -> DataFrame:
    """Every bookmark with ``tags`` and ``is_private`` from a single tag aggregate."""
    summary = tag_summary(tags)
    joined = bookmarks.join(summary, bookmarks["id"] == summary["bookmark_id"], "left")
    return joined.select(*ROW_COLUMNS[:-1], F.coalesce("tags", empty_tags()).alias("tags"),
                         F.coalesce("is_private", F.lit(False)).alias("is_private"))


def tagged_only(bookmarks: DataFrame, tags: DataFrame) -> DataFrame:
    """Bookmarks with at least one tag, with their tags (inner join)."""
    sets = tag_sets(tags)
    joined = bookmarks.join(sets, bookmarks["id"] == sets["bookmark_id"], "inner")
    return joined.select(*ROW_COLUMNS)
