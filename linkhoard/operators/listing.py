"""Listings: ordered, ranked and paged views of the collection.

Two physical shapes:

* **Pages** (a fixed number of rows) use a top-k: only the id and the sort
  columns are read and filtered, ``orderBy().offset().limit()`` becomes a
  per-partition top-k merge (``TakeOrderedAndProject``), and the full rows and
  tags are fetched for the page's ids alone, pushed to the scans as a literal
  filter (at most ``limit`` ids).  Pages deeper than :data:`TOPK_MAX` rows
  switch to a distributed rank.
* **Whole listings** rank every row with :func:`rank_rows`, never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkhoard.operators.ranking import newest_first, rank_bounded, rank_rows
from linkhoard.operators import tagsets
from linkhoard.operators.tagsets import visible, with_tags_and_privacy
from linkhoard.schemas import ROW_COLUMNS

# Largest offset + limit served by a top-k; deeper pages rank all rows.
TOPK_MAX = 100_000

LISTING_COLUMNS = ["position", *ROW_COLUMNS]


def check_limit(limit: int) -> None:
    if limit <= 0:
        raise ValueError("page size must be positive")


def visible_page(bookmarks: DataFrame, tags: DataFrame, p: int = 0, limit: int = 200,
                 order: Sequence[Column] | None = None, sort_columns: Sequence[str] = (
                     "creation_time",), where: Column | None = None) -> DataFrame:
    """Page ``p`` (0-based) of the visible bookmarks in ``order``.

    ``sort_columns`` names the bookmark columns the order reads besides ``id``.
    ``where`` is an optional filter on those columns (e.g. a key position).
    """
    check_limit(limit)
    order = order or newest_first()
    if p < 0:
        raise ValueError("page number must not be negative")
    offset = p * limit
    keys = bookmarks.select("id", *[c for c in sort_columns if c != "id"])
    if where is not None:
        keys = keys.where(where)
    keys = visible(keys, tags)
    if offset + limit <= TOPK_MAX:
        top = keys.orderBy(*order).offset(offset).limit(limit).select("id")
    else:
        ranked = rank_rows(keys, order, name="_r")
        top = ranked.where((F.col("_r") > offset) & (F.col("_r") <= offset + limit)).select("id")
    # At most ``limit`` ids: as a literal filter they reach the Parquet scans,
    # whose row-group statistics then skip most of the table.
    ids = [r.id for r in top.collect()]
    rows = bookmarks.where(F.col("id").isin(ids)).select(*ROW_COLUMNS[:-1])
    sets = tagsets.tag_sets(tags.where(F.col("bookmark_id").isin(ids)))
    rows = rows.join(F.broadcast(sets), rows["id"] == sets["bookmark_id"], "left").select(
        *ROW_COLUMNS[:-1], F.coalesce("tags", tagsets.empty_tags()).alias("tags"))
    return rank_bounded(rows, order).select(*LISTING_COLUMNS)


def rank_listing(rows: DataFrame, order: Sequence[Column] | None = None,
                 group: Sequence[str] = ()) -> DataFrame:
    """Rank whole listings (per group) by ``order`` (newest first); no row cap."""
    return rank_rows(rows, order or newest_first(), group=group)


def visible_rows(bookmarks: DataFrame, tags: DataFrame) -> DataFrame:
    """Visible bookmarks with tags, from one tag aggregate and one join."""
    return (with_tags_and_privacy(bookmarks, tags)
            .where(~F.col("is_private")).drop("is_private"))


def tag_listing(bookmarks: DataFrame, tags: DataFrame, tag: str) -> DataFrame:
    """Visible bookmarks carrying ``tag`` exactly, newest first, all ranked."""
    summary = (tags.groupBy("bookmark_id")
                   .agg(F.sort_array(F.collect_set("tag_name")).alias("tags"),
                        F.max(F.col("tag_name") == "private").alias("is_private"),
                        F.max(F.col("tag_name") == F.lit(tag)).alias("has_tag"))
                   .where(F.col("has_tag") & ~F.col("is_private")))
    rows = bookmarks.join(summary, bookmarks["id"] == summary["bookmark_id"], "inner")
    return rank_listing(rows.select(*ROW_COLUMNS)).select(*LISTING_COLUMNS)


def grouped_listings(bookmarks: DataFrame, tags: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """The visible bookmarks of each ``group``, ranked within it; ``members`` has ``group`` and ``id``, each pair once.

    A bookmark stands in many groups, so only ids and times are ranked.  Texts
    and tags are attached afterwards, in one join.
    """
    times = visible(bookmarks.select("id", "creation_time"), tags)
    ranked = rank_listing(members.join(times, "id"), group=[group]).drop("creation_time")
    return ranked.join(visible_rows(bookmarks, tags), "id").select(group, *LISTING_COLUMNS)


def listings_by_tag(bookmarks: DataFrame, tags: DataFrame) -> DataFrame:
    """Every visible bookmark under each of its tags, ranked within the tag.

    The rank is grouped by tag; a tag on a large share of bookmarks is split
    across partitions by :func:`rank_rows`.
    """
    pairs = tags.select("tag_name", F.col("bookmark_id").alias("id")).distinct()
    return grouped_listings(bookmarks, tags, pairs, "tag_name")
