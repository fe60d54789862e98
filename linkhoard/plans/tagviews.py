"""Tag listings and per-bookmark views: counts, names, favorites, status, groups, times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkhoard.functions.localtime import format_local_minute
from linkhoard.operators import tagsets
from linkhoard.operators.ranking import rank_rows
from linkhoard.operators.tagadmin import name_components
from linkhoard.runtime import new_work_dir
from linkhoard.sources.tables import Collection, read_table


def _visible_tag_rows(tags: DataFrame) -> DataFrame:
    """Tag rows whose bookmark id is not private (orphans included)."""
    return tagsets.visible(tags, tags, id_col="bookmark_id")


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visible bookmarks per tag, as the tag listing shows.

    ``count`` aggregates partially per partition, so a tag on a large share
    of bookmarks is combined before the shuffle.
    """
    tags = read_table(spark, root, "bookmark_tags")
    return (_visible_tag_rows(tags).groupBy("tag_name")
            .agg(F.count(F.lit(1)).alias("bookmarks_count")))


VISIBLE_TAG_ROWS_CTE = """
vt AS (SELECT * FROM bookmark_tags WHERE bookmark_id NOT IN
       (SELECT bookmark_id FROM bookmark_tags WHERE tag_name = 'private'))
"""

TAG_COUNTS_SQL = f"""
WITH {VISIBLE_TAG_ROWS_CTE}
SELECT tag_name, count(*)::BIGINT AS bookmarks_count FROM vt GROUP BY tag_name
"""


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """How many visible bookmarks carry each two tags together, to narrow a tag search.

    Bookmarks with the same tags are counted first, so pairs are formed once
    for each distinct tag set.
    """
    tags = read_table(spark, root, "bookmark_tags")
    sets = (tagsets.tag_sets(_visible_tag_rows(tags).where(F.col("bookmark_id").isNotNull()))
            .groupBy("tags").agg(F.count(F.lit(1)).alias("n")))
    firsts = sets.select("tags", "n", F.posexplode("tags").alias("at", "tag_name"))
    pairs = firsts.select("tag_name", "n", F.explode(F.slice(
        "tags", F.col("at") + 2, F.size("tags") - F.col("at") - 1)).alias("related_tag"))
    return pairs.groupBy("tag_name", "related_tag").agg(F.sum("n").alias("bookmarks_count"))


RELATED_TAGS_SQL = f"""
WITH {VISIBLE_TAG_ROWS_CTE}, t AS (SELECT DISTINCT tag_name, bookmark_id FROM vt)
SELECT a.tag_name, b.tag_name AS related_tag, count(*)::BIGINT AS bookmarks_count
FROM t a JOIN t b ON a.bookmark_id = b.bookmark_id AND a.tag_name < b.tag_name GROUP BY 1, 2
"""


def tag_admin_components(spark: SparkSession, root: str) -> DataFrame:
    """Tag names linked by renames, with the size of each group and its renames and deletions.

    The admin replay handles such a group together, so this shows its largest task.
    """
    requests = read_table(spark, root, "tag_admin_requests")
    renames = requests.where((F.col("action") == "rename") & F.col("tag_name").isNotNull()
                             & (F.col("new_name") != ""))
    deletes = requests.where(F.col("action") == "delete")
    groups = name_components(renames.select(F.col("tag_name").alias("a"), F.col("new_name").alias("b"))) \
        .select(F.col("name").alias("tag_name"), F.col("comp").alias("component"))
    names = groups.groupBy("component").agg(F.count(F.lit(1)).alias("names"))
    counts = (renames.select("tag_name").unionByName(deletes.select("tag_name"))
              .groupBy("tag_name").agg(F.count(F.lit(1)).alias("n"))
              .join(groups, "tag_name").groupBy("component").agg(F.sum("n").alias("requests")))
    return groups.join(names, "component").join(counts, "component") \
                 .select("tag_name", "component", "names", "requests")


TAG_ADMIN_COMPONENTS_SQL = """
WITH RECURSIVE l AS (SELECT tag_name, new_name FROM tag_admin_requests
                     WHERE action = 'rename' AND tag_name IS NOT NULL AND new_name <> ''),
e AS (SELECT tag_name AS a, new_name AS b FROM l UNION SELECT new_name, tag_name FROM l),
r AS (SELECT a AS name, a AS met FROM e UNION SELECT r.name, e.b FROM r JOIN e ON e.a = r.met),
c AS (SELECT name, min(met) AS component, count(*)::BIGINT AS names FROM r GROUP BY name),
q AS (SELECT c.component, count(*)::BIGINT AS requests
      FROM (SELECT tag_name FROM l UNION ALL
            SELECT tag_name FROM tag_admin_requests WHERE action = 'delete') x
      JOIN c ON c.name = x.tag_name GROUP BY 1)
SELECT c.name AS tag_name, component, names, requests FROM c JOIN q USING (component)
"""


def visible_tag_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of tags shown in the tag listing."""
    tags = read_table(spark, root, "bookmark_tags")
    return _visible_tag_rows(tags).select("tag_name").distinct().agg(
        F.count(F.lit(1)).alias("n"))


VISIBLE_TAG_COUNT_SQL = f"""
WITH {VISIBLE_TAG_ROWS_CTE} SELECT count(DISTINCT tag_name)::BIGINT AS n FROM vt
"""


def visible_tag_names(tags: DataFrame) -> DataFrame:
    return _visible_tag_rows(tags).select("tag_name").distinct()


def write_json_array(names: DataFrame, column: str, folder: str) -> None:
    """Write one JSON array of strings, sorted, split over ordered part files.

    A null sentinel row is added and sorted last; rows are ranked by range
    partitioning and each becomes one line: the first opens the array, the
    others start with a comma, and the sentinel closes it.  Concatenating the
    part files in name order gives the array; no task holds more than its
    range of names.
    """
    spark = names.sparkSession
    sentinel = spark.range(1).select(F.lit(None).cast("string").alias("v"))
    values = names.select(F.col(column).alias("v")).unionByName(sentinel)
    ranked = rank_rows(values, [F.col("v").asc_nulls_last()], name="pos")
    item = F.expr("substring(to_json(array(v)), 2, length(to_json(array(v))) - 2)")
    first = F.col("pos") == 1
    line = (F.when(F.col("v").isNull(), F.when(first, F.lit("[]")).otherwise(F.lit("]")))
             .otherwise(F.concat(F.when(first, F.lit("[")).otherwise(F.lit(",")), item)))
    (ranked.select(line.alias("value"), "pos").sortWithinPartitions("pos").select("value")
           .write.mode("error").text(folder))


def read_json_array(folder: str) -> list:
    """Read back an array written by :func:`write_json_array` (local folders)."""
    import glob
    import json
    import os
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return json.loads("".join(open(p, encoding="utf-8").read() for p in parts))


def tag_names_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Names of all visible tags, also written as one JSON array for clients."""
    tags = read_table(spark, root, "bookmark_tags")
    names = visible_tag_names(tags)
    folder = new_work_dir(spark, "tag_names_json", out_dir)
    write_json_array(names, "tag_name", f"{folder}/tag_names")
    return names


TAG_NAMES_JSON_SQL = f"WITH {VISIBLE_TAG_ROWS_CTE} SELECT DISTINCT tag_name FROM vt"


def list_favorites(spark: SparkSession, root: str) -> DataFrame:
    """The saved favorite listing paths."""
    return read_table(spark, root, "favorite_paths").select("path").distinct()


LIST_FAVORITES_SQL = "SELECT DISTINCT path FROM favorite_paths"


def orphan_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows pointing at bookmarks that no longer exist."""
    c = Collection.read(spark, root)
    ids = c.bookmarks.select(F.col("id").alias("bookmark_id"))
    return c.tags.join(ids, "bookmark_id", "left_anti").select("tag_name", "bookmark_id").distinct()


ORPHAN_TAGS_SQL = """
SELECT DISTINCT tag_name, bookmark_id FROM bookmark_tags
WHERE bookmark_id NOT IN (SELECT id FROM bookmarks)
"""


SHARE = 100                # inputs with the same last word that are completed together


def tag_autocomplete(spark: SparkSession, root: str) -> DataFrame:
    """For each partly typed tag field, every visible tag completing its last word.

    Candidates are expanded into their prefixes so the match is an equi join
    on ``(prefix = last word)`` instead of a nested loop over inputs and tags.
    Inputs with one last word are dealt into shares of about :data:`SHARE`, so
    that a word typed often, or no word at all, is answered by many tasks.
    """
    tags = read_table(spark, root, "bookmark_tags")
    inputs = read_table(spark, root, "autocomplete_inputs")
    cands = visible_tag_names(tags)
    prefixes = cands.select("tag_name", F.explode(F.sequence(F.lit(0), F.length("tag_name")))
                            .alias("k")).select(
        "tag_name", F.expr("substring(tag_name, 1, k)").alias("word"))
    words = inputs.select("input_id", "input",
                          F.substring_index("input", " ", -1).alias("word"))
    asked = words.groupBy("word").agg(F.ceil(F.count(F.lit(1)) / SHARE).alias("shares"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = words.join(asked, "word").withColumn("share", F.pmod(F.xxhash64("input_id"), "shares")).drop("shares")
    answers = prefixes.join(asked, "word").select(
        "word", "tag_name", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    matched = dealt.repartition(parts, "word", "share").join(answers.repartition(parts, "word", "share"), ["word", "share"])
    head = F.expr("substring(input, 1, length(input) - length(word))")
    return matched.select("input_id", "tag_name", F.concat(head, F.col("tag_name")).alias("completed"))


TAG_AUTOCOMPLETE_SQL = f"""
WITH {VISIBLE_TAG_ROWS_CTE},
c AS (SELECT DISTINCT tag_name FROM vt),
w AS (SELECT input_id, input,
             CASE WHEN position(' ' IN input) = 0 THEN input
                  ELSE input[length(input) - position(' ' IN reverse(input)) + 2:] END AS word
      FROM autocomplete_inputs)
SELECT w.input_id, c.tag_name,
       substr(w.input, 1, length(w.input) - length(w.word)) || c.tag_name AS completed
FROM w JOIN c ON starts_with(c.tag_name, w.word)
"""

# Display statuses in order of precedence, matched on a tag's suffix.
STATUS_ORDER = ["dup", "done", "todo", "best", "imp"]


def _ends_with(suffix: str):
    return lambda t: t.endswith(F.lit(suffix))


def bookmark_status(spark: SparkSession, root: str) -> DataFrame:
    """Display status (first of dup, done, todo, best, imp ending some tag) and next action."""
    c = Collection.read(spark, root)
    rows = tagsets.with_tags(c.bookmarks.select("id", "url", "name", "creation_time",
                                                "description"), c.tags)
    status = F.lit(None).cast("string")
    for s in reversed(STATUS_ORDER):
        status = F.when(F.exists("tags", _ends_with(s)), F.lit(s)).otherwise(status)
    nxt = F.when(F.array_contains("tags", "todo"), F.lit("done")).otherwise(F.lit("todo"))
    return rows.select("id", status.alias("status"), nxt.alias("next_action"))


BOOKMARK_STATUS_SQL = """
WITH ts AS (SELECT bookmark_id, list(tag_name) AS tags FROM bookmark_tags GROUP BY bookmark_id),
r AS (SELECT b.id, coalesce(ts.tags, []::VARCHAR[]) AS tags FROM bookmarks b
      LEFT JOIN ts ON ts.bookmark_id = b.id)
SELECT id,
  CASE WHEN len(list_filter(tags, lambda t: ends_with(t, 'dup'))) > 0 THEN 'dup'
       WHEN len(list_filter(tags, lambda t: ends_with(t, 'done'))) > 0 THEN 'done'
       WHEN len(list_filter(tags, lambda t: ends_with(t, 'todo'))) > 0 THEN 'todo'
       WHEN len(list_filter(tags, lambda t: ends_with(t, 'best'))) > 0 THEN 'best'
       WHEN len(list_filter(tags, lambda t: ends_with(t, 'imp'))) > 0 THEN 'imp' END AS status,
  CASE WHEN list_contains(tags, 'todo') THEN 'done' ELSE 'todo' END AS next_action
FROM r
"""


def url_host(url):
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; '' without ``://``."""
    return F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)


def group_listing(spark: SparkSession, root: str) -> DataFrame:
    """Bookmarks grouped by URL host with group size and sorted member ids."""
    b = read_table(spark, root, "bookmarks")
    return (b.select(url_host(F.col("url")).alias("host"), "id")
             .groupBy("host").agg(F.count(F.lit(1)).alias("n"),
                                  F.sort_array(F.collect_list("id")).alias("members")))


GROUP_LISTING_SQL = """
SELECT coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1), '') AS host, count(*)::BIGINT AS n,
       list_sort(list(id)) AS members
FROM bookmarks GROUP BY 1
"""


def format_creation_times(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Each bookmark's creation time as local ``YYYY-MM-DDTHH:MM`` in ``tz``."""
    b = read_table(spark, root, "bookmarks")
    return b.select("id", format_local_minute(F.col("creation_time"), F.lit(tz))
                    .alias("created_local"))


FORMAT_CREATION_TIMES_SQL = """
SELECT id, strftime(timezone('UTC', to_timestamp(creation_time)), '%Y-%m-%dT%H:%M')
       AS created_local FROM bookmarks
"""
