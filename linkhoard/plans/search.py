"""Search jobs with one parameter set: phrase, boolean, fields, anchored, near,
highlight, LIKE, the main text search and tag intersection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkhoard.functions.text import py_fts_lower
from linkhoard.operators import search as s
from linkhoard.operators import tagsets
from linkhoard.operators.listing import rank_listing
from linkhoard.schemas import ROW_COLUMNS
from linkhoard.sources.tables import Collection, read_table


def _collection(spark: SparkSession, root: str, include_private: bool) -> Collection:
    """The collection to search: all bookmarks, or only visible ones when private
    bookmarks are excluded (searches show private bookmarks by default)."""
    c = Collection.read(spark, root)
    if include_private:
        return c
    return Collection(tagsets.visible(c.bookmarks, c.tags), c.tags, c.favorites)


def _listing(c: Collection, rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Matched bookmarks with tags, ranked newest first (private ones included)."""
    sets = tagsets.tag_sets(c.tags)
    joined = rows.join(sets, rows["id"] == sets["bookmark_id"], "left")
    with_tags = joined.select(*ROW_COLUMNS[:-1], *extra,
                              F.coalesce("tags", tagsets.empty_tags()).alias("tags"))
    return rank_listing(with_tags).select("position", *extra, *ROW_COLUMNS)


def search_phrase(spark: SparkSession, root: str, text: str = "quel",
                  include_private: bool = True) -> DataFrame:
    """Bookmarks whose name, url or description contains ``text``, ignoring case."""
    c = _collection(spark, root, include_private)
    return _listing(c, c.bookmarks.where(s.Phrase(text).column()))


def _phrase_sql(x: str, fields=("name", "url", "description")) -> str:
    if len(x) < 3:
        return "false"
    return "(" + " OR ".join(f"contains(lower({f}), '{x}')" for f in fields) + ")"


def _search_sql(where: str) -> str:
    return f"""
WITH ts AS (SELECT bookmark_id, list_sort(list_distinct(list(tag_name))) AS tags
            FROM bookmark_tags GROUP BY bookmark_id)
SELECT row_number() OVER (ORDER BY b.creation_time DESC, b.id DESC) AS position,
       b.id, b.url, b.name, b.creation_time, b.description,
       coalesce(ts.tags, []::VARCHAR[]) AS tags
FROM bookmarks b LEFT JOIN ts ON ts.bookmark_id = b.id WHERE {where}
"""


SEARCH_PHRASE_SQL = _search_sql(_phrase_sql("quel"))


def default_boolean() -> s.Predicate:
    """``quel`` and (``lum`` or ``tas``) and not ``ren``."""
    return s.Phrase("quel") & (s.Phrase("lum") | s.Phrase("tas")) - s.Phrase("ren")


def search_boolean(spark: SparkSession, root: str,
                   predicate: s.Predicate | None = None,
                   include_private: bool = True) -> DataFrame:
    """Bookmarks satisfying a boolean combination of phrases (each in any field)."""
    c = _collection(spark, root, include_private)
    pred = predicate or default_boolean()
    return _listing(c, c.bookmarks.where(pred.column()))


SEARCH_BOOLEAN_SQL = _search_sql(
    f"{_phrase_sql('quel')} AND ({_phrase_sql('lum')} OR {_phrase_sql('tas')}) "
    f"AND NOT {_phrase_sql('ren')}")


def search_fields(spark: SparkSession, root: str, text: str = "quel",
                  fields: Sequence[str] = ("name", "description"),
                  include_private: bool = True) -> DataFrame:
    """Bookmarks where ``text`` matches within the chosen fields only."""
    c = _collection(spark, root, include_private)
    chosen = tuple(f for f in fields if f in s.FIELDS)
    return _listing(c, c.bookmarks.where(s.Phrase(text, chosen).column()))


SEARCH_FIELDS_SQL = _search_sql(_phrase_sql("quel", ("name", "description")))


def search_anchored(spark: SparkSession, root: str, text: str = "quel",
                    include_private: bool = True) -> DataFrame:
    """Bookmarks where some field begins with ``text``, ignoring case."""
    c = _collection(spark, root, include_private)
    return _listing(c, c.bookmarks.where(s.anchored(text)))


SEARCH_ANCHORED_SQL = _search_sql(
    "(starts_with(lower(name), 'quel') OR starts_with(lower(url), 'quel') "
    "OR starts_with(lower(description), 'quel'))")


def search_near(spark: SparkSession, root: str, a: str = "quel", b: str = "lum",
                n: int = 10,
                include_private: bool = True,
                phrases: Sequence[str] | None = None) -> DataFrame:
    """Bookmarks with ``a`` and ``b``, or all of ``phrases`` if given, close together in the same field."""
    c = _collection(spark, root, include_private)
    return _listing(c, c.bookmarks.where(s.near([a, b] if phrases is None else phrases, n)))


def search_highlight(spark: SparkSession, root: str,
                     phrases: Sequence[str] = ("quel", "ellu")) -> DataFrame:
    """Matching bookmarks with every run of phrase matches marked in name and description."""
    b = read_table(spark, root, "bookmarks")
    cond = F.lit(False)
    for p in phrases:
        cond = cond | s.Phrase(p).column()
    hits = b.where(cond).select("id", "name", "description")
    lowered = sorted({py_fts_lower(p) for p in phrases if len(p) >= 3})
    return s.highlighted(hits, s.sql_array(lowered)).select("id", "name", "description")


def search_like(spark: SparkSession, root: str, text: str = "a_c",
                include_private: bool = True) -> DataFrame:
    """Pattern search over url, name and description, as the fallback search does."""
    c = _collection(spark, root, include_private)
    return _listing(c, c.bookmarks.where(s.like_any_field(text)))


SEARCH_LIKE_SQL = _search_sql(
    "(lower(url) LIKE '%a_c%' OR lower(name) LIKE '%a_c%' OR lower(description) LIKE '%a_c%')")


def search_text(spark: SparkSession, root: str, text: str = "quel lum",
                include_private: bool = True) -> DataFrame:
    """The main search: all words must match (highlighted), else a LIKE fallback.

    Hits are ranked on narrow rows; highlights are computed once, afterwards.
    """
    c = _collection(spark, root, include_private)
    hits = s.text_search(c.bookmarks, text, highlight=False)
    ranked = _listing(c, hits.select(*ROW_COLUMNS[:-1], "matched_by"), extra=("matched_by",))
    terms = s.sql_array(sorted({py_fts_lower(t) for t in s.text_terms(text)}))
    marked = s.highlighted(ranked.where(F.col("matched_by") == "fts"), terms)
    plain = ranked.where(F.col("matched_by") != "fts")
    return marked.unionByName(plain).select("position", "matched_by", *ROW_COLUMNS)


def with_all_tags(spark: SparkSession, root: str,
                  tags: Sequence[str] = ("reading", "todo"),
                  include_private: bool = True) -> DataFrame:
    """Bookmarks carrying every listed tag exactly, private ones included."""
    c = _collection(spark, root, include_private)
    ids = s.holders_of_all(c.tags, tags)
    return _listing(c, c.bookmarks.join(ids.withColumnRenamed("bookmark_id", "id"), "id",
                                        "left_semi"))


WITH_ALL_TAGS_SQL = _search_sql(
    "b.id IN (SELECT bookmark_id FROM bookmark_tags WHERE tag_name = 'reading') "
    "AND b.id IN (SELECT bookmark_id FROM bookmark_tags WHERE tag_name = 'todo')")
