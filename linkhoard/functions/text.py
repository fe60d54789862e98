"""Text expressions: the three case rules, LIKE patterns, match positions, trigrams.

Three comparisons coexist and must not be mixed:

* tags compare exactly;
* full-text matching lower-cases character by character (accents kept);
* the LIKE fallback folds ASCII letters only.

Spark's ``lower`` follows Java's full case mapping, which turns ``İ`` into two
characters and lower-cases ``Σ`` by context.  Mapping those two first makes
``lower`` a one-to-one, per-character mapping, so offsets found in the
lowered text are offsets in the original text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Characters whose full lower-case mapping is not a single fixed character,
# and the single characters they map to one by one.
SPECIAL_UPPER = "İΣ"
SPECIAL_LOWER = "iσ"

# Highlight markers around matched text.
MARK_OPEN = "<mark>"
MARK_CLOSE = "</mark>"

# Full-text phrases shorter than this match nothing (trigram matching).
MIN_TERM = 3


def fts_lower(c: Column) -> Column:
    """Per-character Unicode lower case, accents kept."""
    return F.lower(F.translate(c, SPECIAL_UPPER, SPECIAL_LOWER))


def py_fts_lower(s: str) -> str:
    """The same mapping for a Python literal parameter."""
    return "".join(ch.lower() if len(ch.lower()) == 1 else ch for ch in
                   s.translate(str.maketrans(SPECIAL_UPPER, SPECIAL_LOWER)))


def ascii_fold(c: Column) -> Column:
    """Fold ASCII letters only (``É`` and ``é`` stay different)."""
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def like_contains_pattern(text: Column) -> Column:
    """``'%' + text + '%'`` where ``%`` and ``_`` in text stay wildcards.

    There is no escape character in this LIKE, but Spark's LIKE treats a
    backslash as one, so backslashes are doubled to stay literal.
    """
    return F.concat(F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def bind(value_sql: str, var: str, body_sql: str) -> str:
    """SQL: ``body_sql`` with ``var`` bound to ``value_sql``, evaluated once per row.

    The optimizer inlines column aliases into the expressions that use them,
    so a lowered text referenced inside a lambda would be recomputed at every
    lambda step.  A lambda variable is evaluated once, whatever the plan.
    """
    return f"element_at(transform(array({value_sql}), {var} -> {body_sql}), 1)"


def lowered_sql(field: str) -> str:
    return f"lower(translate({field}, '{SPECIAL_UPPER}', '{SPECIAL_LOWER}'))"


def like_match(field: str, text: str) -> Column:
    """``field LIKE '%' || text || '%'`` for per-row patterns; both already ASCII-folded.

    ``field`` and ``text`` are SQL expressions (column names).  Spark compiles
    a per-row LIKE pattern into a regex for every row, so cheaper exact forms
    come first: a pattern without wildcards is a substring test; a pattern
    with ``%`` but no ``_`` is a chain of literal segments, and ``'%s1%s2%'``
    matches exactly when the segments occur in order without overlapping, so
    the leftmost occurrence of each is found with ``locate`` after the
    previous one (splitting on the single character ``%`` needs no regex).
    Only patterns holding ``_`` go through LIKE.
    """
    chain = (f"aggregate(split({text}, '%', -1), 1, (pos, seg) -> CASE WHEN pos = 0 THEN 0"
             f" WHEN seg = '' THEN pos WHEN locate(seg, {field}, pos) = 0 THEN 0"
             f" ELSE locate(seg, {field}, pos) + length(seg) END) > 0")
    like = f"{field} LIKE concat('%', replace({text}, '\\\\', '\\\\\\\\'), '%')"
    return F.expr(f"CASE WHEN instr({text}, '_') > 0 THEN {like}"
                  f" WHEN instr({text}, '%') > 0 THEN {chain}"
                  f" ELSE contains({field}, {text}) END")


def match_starts(lowered: str, phrase: str) -> str:
    """SQL: 1-based starts of every occurrence of ``phrase`` in ``lowered``, overlaps included.

    ``lowered`` names a column of lowered text and ``phrase`` is an SQL
    expression of a lowered phrase.  Occurrences are chained with ``locate``
    (native string search), so the lambda runs once per occurrence, not once
    per character.  The chain length is bounded by the non-overlapping count
    (from ``replace``), times the phrase length when the phrase overlaps
    itself (has a border), since every occurrence starts within one phrase
    length of a non-overlapping one.
    """
    lp = f"length({phrase})"
    count = f"(CAST((length({lowered}) - length(replace({lowered}, {phrase}, ''))) / {lp} AS INT))"
    border = (f"exists(sequence(1, greatest({lp} - 1, 1)), k -> {lp} > 1 AND "
              f"substring({phrase}, 1, k) = substring({phrase}, {lp} - k + 1, k))")
    steps = f"(CASE WHEN {border} THEN {count} * {lp} ELSE {count} END)"
    chain = (f"aggregate(sequence(1, {steps}), named_struct('hits', cast(array() as array<int>),"
             f" 'next', 1), (acc, i) -> CASE WHEN acc.next = 0 THEN acc ELSE"
             f" named_struct('hits', CASE WHEN locate({phrase}, {lowered}, acc.next) = 0"
             f" THEN acc.hits ELSE concat(acc.hits, array(locate({phrase}, {lowered}, acc.next)))"
             f" END, 'next', CASE WHEN locate({phrase}, {lowered}, acc.next) = 0 THEN 0"
             f" ELSE locate({phrase}, {lowered}, acc.next) + 1 END) END).hits")
    return (f"(CASE WHEN {lp} > 0 AND {count} > 0 THEN {chain}"
            f" ELSE cast(array() as array<int>) END)")


def windows_sql(field: str, size: int) -> str:
    """SQL: the distinct ``size``-character windows of the lowered field.

    A zero-width lookahead with a capture group makes the regex engine emit
    every overlapping window natively (``(?s)`` lets windows span newlines; the
    last dot moves on by one whole character, also beyond U+FFFF),
    instead of one lambda call per character.
    """
    return (f"array_distinct(regexp_extract_all({lowered_sql(field)},"
            f" '(?s)(?=(.{{{size}}})).', 1))")


def trigram_sql(field: str) -> str:
    """SQL: the distinct three-character windows of the lowered field."""
    return windows_sql(field, 3)
