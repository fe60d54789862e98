"""Text and tag search over the collection.

Full-text matching: a phrase matches a field when the field, lower-cased
character by character, contains the lower-cased phrase; phrases under three
characters match nothing.  Fields are name, url and description.  Searches
include private bookmarks and list results newest first.

Predicates compose as Python objects (:class:`Phrase` with ``&``, ``|`` and
``-`` for "and not"), compiled to one Column, so a boolean search is a single
filter inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkhoard.functions.highlight import highlight
from linkhoard.functions.text import (MIN_TERM, ascii_fold, bind, fts_lower,
                                      like_contains_pattern, lowered_sql, match_starts,
                                      py_fts_lower)

FIELDS = ("name", "url", "description")


def phrase_in(field: str, phrase: str) -> Column:
    """Column: ``phrase`` occurs in ``field`` under per-character lower case."""
    if len(phrase) < MIN_TERM:
        return F.lit(False)
    return fts_lower(F.col(field)).contains(F.lit(py_fts_lower(phrase)))


class Predicate:
    def column(self) -> Column:
        raise NotImplementedError

    def __and__(self, other: "Predicate") -> "Predicate":
        return _Both(self, other)

    def __or__(self, other: "Predicate") -> "Predicate":
        return _Either(self, other)

    def __sub__(self, other: "Predicate") -> "Predicate":
        return _Without(self, other)


@dataclass(frozen=True)
class Phrase(Predicate):
    """Holds when the phrase matches some field (by default any of the three)."""

    text: str
    fields: tuple[str, ...] = FIELDS

    def column(self) -> Column:
        out = F.lit(False)
        for f in self.fields:
            out = out | phrase_in(f, self.text)
        return out


@dataclass(frozen=True)
class _Both(Predicate):
    a: Predicate
    b: Predicate

    def column(self) -> Column:
        return self.a.column() & self.b.column()


@dataclass(frozen=True)
class _Either(Predicate):
    a: Predicate
    b: Predicate

    def column(self) -> Column:
        return self.a.column() | self.b.column()


@dataclass(frozen=True)
class _Without(Predicate):
    a: Predicate
    b: Predicate

    def column(self) -> Column:
        return self.a.column() & ~self.b.column()


def anchored(text: str, fields: Sequence[str] = FIELDS) -> Column:
    """Some field, lower-cased, starts with ``text`` lower-cased (leading spaces count)."""
    if len(text) < MIN_TERM:
        return F.lit(False)
    low = F.lit(py_fts_lower(text))
    out = F.lit(False)
    for f in fields:
        out = out | fts_lower(F.col(f)).startswith(low)
    return out


def near(phrases: Sequence[str], n: int = 10, fields: Sequence[str] = FIELDS) -> Column:
    """Occurrences of all ``phrases`` in one field, the last to start at most
    ``n - 2`` characters after the end of each other one (overlaps qualify).

    A single phrase only has to occur; no phrases match nothing.  The lowered
    field and the starts of each phrase are bound once per row (:func:`bind`).
    For each start that may be the last, the window in which another phrase has
    to start is compared with that phrase's starts by the native ``arrays_overlap``.
    """
    if not phrases or any(p is None or len(p) < MIN_TERM for p in phrases):
        return F.lit(False)
    lowered = sorted({py_fts_lower(p) for p in phrases})
    reach = [len(p) + n - 2 for p in lowered]
    last = []
    for k in range(len(lowered)):
        others = [j for j in range(len(lowered)) if j != k]
        if all(reach[j] >= 0 for j in others):
            close = " AND ".join(f"arrays_overlap(sequence(y - {reach[j]}, y), hits[{j}])" for j in others)
            last.append(f"exists(hits[{k}], y -> {close or 'true'})")
    if not last:
        return F.lit(False)
    held = " AND ".join(f"contains(lowv, {_sql_str(p)})" for p in lowered)
    starts = "array(" + ", ".join(match_starts("lowv", _sql_str(p)) for p in lowered) + ")"
    body = f"CASE WHEN {held} THEN {bind(starts, 'hits', ' OR '.join(last))} ELSE false END"
    out = F.lit(False)
    for f in fields:
        out = out | F.coalesce(F.expr(bind(lowered_sql(f), "lowv", body)), F.lit(False))
    return out


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(values: Sequence[str]) -> str:
    return "array(" + ", ".join(_sql_str(v) for v in values) + ")" if values else \
        "cast(array() as array<string>)"


def highlighted(df: DataFrame, phrases_sql: str) -> DataFrame:
    """Wrap matches of the phrases (an SQL array of lowered phrases) in name and description."""
    phrases = F.expr(phrases_sql)
    marked = {"name": highlight(F.col("name"), phrases),
              "description": highlight(F.col("description"), phrases)}
    return df.select(*[marked[c].alias(c) if c in marked else F.col(c) for c in df.columns])


def like_any_field(text: str) -> Column:
    """``LIKE '%text%'`` on url, name or description, folding ASCII letters only."""
    pattern = like_contains_pattern(ascii_fold(F.lit(text)))
    out = F.lit(False)
    for f in ("url", "name", "description"):
        out = out | F.like(ascii_fold(F.col(f)), pattern)
    return out


def text_terms(text: str) -> list[str]:
    """Search terms: split on spaces, terms under three characters dropped."""
    return [t for t in text.split(" ") if len(t) >= MIN_TERM]


def text_search(bookmarks: DataFrame, text: str, highlight: bool = True) -> DataFrame:
    """Full-text hits for all terms (highlighted unless ``highlight`` is false), or
    LIKE hits on the whole text if there are none.

    Whether there is a full-text hit is asked first, which ends at the first
    one, so the plan holds only the scan that is needed.  Returns bookmark rows
    (without tags) with ``matched_by``.
    """
    terms = text_terms(text)
    if terms:
        cond = F.lit(True)
        for t in terms:
            cond = cond & Phrase(t).column()
        hits = bookmarks.where(cond)
        if not hits.isEmpty():
            if highlight:
                hits = highlighted(hits, sql_array(sorted({py_fts_lower(t) for t in terms})))
            return hits.withColumn("matched_by", F.lit("fts"))
    return bookmarks.where(like_any_field(text)).withColumn("matched_by", F.lit("like"))


def holders_of_all(tags: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Bookmark ids holding every tag in ``wanted`` exactly; none if a tag is empty."""
    want = sorted(set(wanted))
    if not want or "" in want:
        return tags.select("bookmark_id").where(F.lit(False))
    return (tags.where(F.col("tag_name").isin(want))
                .groupBy("bookmark_id").agg(F.countDistinct("tag_name").alias("_k"))
                .where(F.col("_k") == len(want)).select("bookmark_id"))
