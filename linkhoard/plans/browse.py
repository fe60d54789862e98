"""Browsing jobs: pages, whole listings, tag listings and lookups.

Each job takes ``(spark, root)`` - ``root`` is the folder holding the tables
as ``<name>.parquet`` - plus keyword parameters, and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkhoard.operators import listing, tagsets
from linkhoard.operators.listing import LISTING_COLUMNS
from linkhoard.schemas import ROW_COLUMNS
from linkhoard.sources.tables import Collection, read_table

# Shared SQL: each bookmark with its sorted tag set and the private flag.
ROWS_CTE = """
ts AS (SELECT bookmark_id, list_sort(list_distinct(list(tag_name))) AS tags,
              bool_or(tag_name = 'private') AS priv
       FROM bookmark_tags GROUP BY bookmark_id),
rows AS (SELECT b.id, b.url, b.name, b.creation_time, b.description,
                coalesce(ts.tags, []::VARCHAR[]) AS tags, coalesce(ts.priv, false) AS priv,
                ts.bookmark_id IS NOT NULL AS tagged
         FROM bookmarks b LEFT JOIN ts ON b.id = ts.bookmark_id)
"""

NEWEST_ORDER = "ORDER BY creation_time DESC, id DESC"


def newest_visible_page(spark: SparkSession, root: str, limit: int = 200) -> DataFrame:
    """The collection's front page: the newest ``limit`` visible bookmarks."""
    c = Collection.read(spark, root)
    return listing.visible_page(c.bookmarks, c.tags, 0, limit)


NEWEST_VISIBLE_PAGE_SQL = f"""
WITH {ROWS_CTE}
SELECT row_number() OVER ({NEWEST_ORDER}) AS position, id, url, name, creation_time,
       description, tags
FROM rows WHERE NOT priv {NEWEST_ORDER} LIMIT 200
"""


def browse_page(spark: SparkSession, root: str, p: int = 0, limit: int = 200) -> DataFrame:
    """Zero-based page ``p`` of visible bookmarks, newest first."""
    c = Collection.read(spark, root)
    return listing.visible_page(c.bookmarks, c.tags, p, limit)


BROWSE_PAGE_SQL = NEWEST_VISIBLE_PAGE_SQL


def browse_all_pages(spark: SparkSession, root: str, limit: int = 200) -> DataFrame:
    """Every page of the visible listing at once, labelled with page and position."""
    listing.check_limit(limit)
    c = Collection.read(spark, root)
    return _in_pages(listing.rank_listing(listing.visible_rows(c.bookmarks, c.tags)), limit)


def _in_pages(ranked: DataFrame, limit: int) -> DataFrame:
    """Ranked rows with their page, counted from 0, and their position on it."""
    r0 = F.col("position") - 1
    return ranked.select((r0 / F.lit(limit)).cast("long").alias("page"),
                         (r0 % F.lit(limit) + 1).cast("long").alias("position"),
                         *ROW_COLUMNS)


BROWSE_ALL_PAGES_SQL = f"""
WITH {ROWS_CTE},
r AS (SELECT *, row_number() OVER ({NEWEST_ORDER}) - 1 AS r0 FROM rows WHERE NOT priv)
SELECT (r0 // 200)::BIGINT AS page, (r0 % 200 + 1)::BIGINT AS position, id, url, name,
       creation_time, description, tags FROM r
"""


def browse_all_pages_by_tags(spark: SparkSession, root: str, limit: int = 200) -> DataFrame:
    """Every page of the visible listing sorted on tags, so bookmarks tagged alike stand together.

    Untagged bookmarks come first; bookmarks with the same tags go by id, descending.
    """
    listing.check_limit(limit)
    c = Collection.read(spark, root)
    order = [F.size("tags") > 0, F.array_join("tags", ","), F.col("id").desc()]
    return _in_pages(listing.rank_listing(listing.visible_rows(c.bookmarks, c.tags), order), limit)


BROWSE_ALL_PAGES_BY_TAGS_SQL = f"""
WITH {ROWS_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY len(tags) > 0, array_to_string(tags, ','), id DESC) - 1
             AS r0 FROM rows WHERE NOT priv)
SELECT (r0 // 200)::BIGINT AS page, (r0 % 200 + 1)::BIGINT AS position, id, url, name,
       creation_time, description, tags FROM r
"""


def browse_page_by_name(spark: SparkSession, root: str, p: int = 0,
                        limit: int = 200) -> DataFrame:
    """Page ``p`` of visible bookmarks ordered by name (code point), then id descending."""
    c = Collection.read(spark, root)
    return listing.visible_page(c.bookmarks, c.tags, p, limit, order=[F.col("name").asc(), F.col("id").desc()],
                                sort_columns=("name",))


BROWSE_PAGE_BY_NAME_SQL = f"""
WITH {ROWS_CTE}
SELECT row_number() OVER (ORDER BY name ASC, id DESC) AS position, id, url, name,
       creation_time, description, tags
FROM rows WHERE NOT priv ORDER BY name ASC, id DESC LIMIT 200
"""


def page_after_key(spark: SparkSession, root: str, after_time: int = 1704067200,
                   after_id: int = 0, limit: int = 200) -> DataFrame:
    """The page after the key ``(after_time, after_id)`` in newest-first order.

    Key paging never skips rows with an offset: the key becomes a filter that
    reaches the Parquet scan, and the page is a top-k.
    """
    c = Collection.read(spark, root)
    ct, i = F.col("creation_time"), F.col("id")
    after = (ct < F.lit(after_time)) | ((ct == F.lit(after_time)) & (i < F.lit(after_id)))
    return listing.visible_page(c.bookmarks, c.tags, 0, limit, where=after)


PAGE_AFTER_KEY_SQL = f"""
WITH {ROWS_CTE}
SELECT row_number() OVER ({NEWEST_ORDER}) AS position, id, url, name, creation_time,
       description, tags
FROM rows WHERE NOT priv AND (creation_time < 1704067200
                              OR (creation_time = 1704067200 AND id < 0))
{NEWEST_ORDER} LIMIT 200
"""


def count_visible(spark: SparkSession, root: str) -> DataFrame:
    """Number of non-private bookmarks, untagged ones included."""
    c = Collection.read(spark, root)
    return tagsets.visible(c.bookmarks.select("id"), c.tags).agg(
        F.count(F.lit(1)).alias("n"))


COUNT_VISIBLE_SQL = f"WITH {ROWS_CTE} SELECT count(*)::BIGINT AS n FROM rows WHERE NOT priv"


def page_count(spark: SparkSession, root: str, limit: int = 200) -> DataFrame:
    """Visible bookmarks and the number of pages of ``limit`` rows."""
    listing.check_limit(limit)
    n = count_visible(spark, root)
    return n.select("n", F.lit(limit).cast("long").alias("limit"),
                    ((F.col("n") + F.lit(limit - 1)) / F.lit(limit)).cast("long").alias("pages"))


PAGE_COUNT_SQL = f"""
WITH {ROWS_CTE}, c AS (SELECT count(*)::BIGINT AS n FROM rows WHERE NOT priv)
SELECT n, 200::BIGINT AS "limit", ((n + 199) // 200)::BIGINT AS pages FROM c
"""


def visible_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """All bookmarks not hidden by the private tag, with their tags."""
    c = Collection.read(spark, root)
    return listing.visible_rows(c.bookmarks, c.tags).select(*ROW_COLUMNS)


VISIBLE_BOOKMARKS_SQL = f"""
WITH {ROWS_CTE} SELECT id, url, name, creation_time, description, tags FROM rows WHERE NOT priv
"""


def tagged_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """Bookmarks with at least one tag, with their tags."""
    c = Collection.read(spark, root)
    return tagsets.tagged_only(c.bookmarks, c.tags)


TAGGED_BOOKMARKS_SQL = f"""
WITH {ROWS_CTE} SELECT id, url, name, creation_time, description, tags FROM rows WHERE tagged
"""


def bookmarks_with_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every bookmark with its sorted tag set; untagged ones get an empty set."""
    c = Collection.read(spark, root)
    return tagsets.with_tags(c.bookmarks, c.tags)


BOOKMARKS_WITH_TAGS_SQL = f"""
WITH {ROWS_CTE} SELECT id, url, name, creation_time, description, tags FROM rows
"""


def tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each tagged bookmark id with its sorted set of tag names (orphans included)."""
    return tagsets.tag_sets(read_table(spark, root, "bookmark_tags"))


TAG_SETS_SQL = """
SELECT bookmark_id, list_sort(list_distinct(list(tag_name))) AS tags
FROM bookmark_tags GROUP BY bookmark_id
"""


def private_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids hidden from listings by the exact tag ``private``."""
    return tagsets.private_ids(read_table(spark, root, "bookmark_tags"))


PRIVATE_IDS_SQL = "SELECT DISTINCT bookmark_id FROM bookmark_tags WHERE tag_name = 'private'"


def home_listing(spark: SparkSession, root: str) -> DataFrame:
    """The home page: visible bookmarks tagged ``imp``, newest first."""
    c = Collection.read(spark, root)
    return listing.tag_listing(c.bookmarks, c.tags, "imp")


def _tag_listing_sql(tag: str) -> str:
    return f"""
WITH {ROWS_CTE}
SELECT row_number() OVER ({NEWEST_ORDER}) AS position, id, url, name, creation_time,
       description, tags
FROM rows WHERE NOT priv AND list_contains(tags, '{tag}')
"""


HOME_LISTING_SQL = _tag_listing_sql("imp")


def bookmarks_by_tag(spark: SparkSession, root: str, tag: str = "reading") -> DataFrame:
    """The listing of one tag (exact match), newest first, without a page limit."""
    c = Collection.read(spark, root)
    return listing.tag_listing(c.bookmarks, c.tags, tag)


BOOKMARKS_BY_TAG_SQL = _tag_listing_sql("reading")


def all_tag_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every tag's listing at once: each visible bookmark under each of its tags."""
    c = Collection.read(spark, root)
    return listing.listings_by_tag(c.bookmarks, c.tags)


ALL_TAG_LISTINGS_SQL = f"""
WITH {ROWS_CTE},
pairs AS (SELECT DISTINCT tag_name, bookmark_id FROM bookmark_tags)
SELECT p.tag_name,
       row_number() OVER (PARTITION BY p.tag_name ORDER BY r.creation_time DESC, r.id DESC)
           AS position,
       r.id, r.url, r.name, r.creation_time, r.description, r.tags
FROM pairs p JOIN rows r ON r.id = p.bookmark_id WHERE NOT r.priv
"""


def favorite_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listing behind each saved ``/tags/<name>`` favorite path."""
    c = Collection.read(spark, root)
    paths = (c.favorites.where(F.col("path").startswith("/tags/")).select("path").distinct()
             .withColumn("tag_name", F.expr("substring(path, 7)")))
    pairs = c.tags.select("tag_name", F.col("bookmark_id").alias("id")).distinct()
    under = paths.join(pairs, "tag_name").select("path", "id")
    return listing.grouped_listings(c.bookmarks, c.tags, under, "path")


FAVORITE_LISTINGS_SQL = f"""
WITH {ROWS_CTE},
paths AS (SELECT DISTINCT path, substr(path, 7) AS name FROM favorite_paths
          WHERE starts_with(path, '/tags/'))
SELECT p.path,
       row_number() OVER (PARTITION BY p.path ORDER BY r.creation_time DESC, r.id DESC)
           AS position,
       r.id, r.url, r.name, r.creation_time, r.description, r.tags
FROM paths p JOIN rows r ON list_contains(r.tags, p.name) WHERE NOT r.priv
"""


def lookup_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The bookmarks that edit requests target, with tags, as the edit form loads them."""
    c = Collection.read(spark, root)
    keys = read_table(spark, root, "edit_requests").select("id").distinct()
    return tagsets.with_tags(c.bookmarks.join(keys, "id", "left_semi"), c.tags)


LOOKUP_BY_ID_SQL = f"""
WITH {ROWS_CTE}
SELECT id, url, name, creation_time, description, tags FROM rows
WHERE id IN (SELECT id FROM edit_requests)
"""
