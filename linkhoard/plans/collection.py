"""Whole-collection jobs: constraint checks, clean snapshots and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkhoard.operators import tagsets
from linkhoard.runtime import dealt, new_work_dir, stored
from linkhoard.sources import snapshots
from linkhoard.sources.tables import Collection

# Header of the eight-column bookmark exchange CSV, in file order.
CSV_COLUMNS = ["title", "note", "excerpt", "url", "tags", "created", "cover", "highlights"]


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """The non-null values of ``key`` that several rows hold."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")) \
             .where(F.col("_n") > 1).select(key)


def _held_by_others(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``key`` value occurs on another row as well."""
    return df.join(_repeated(df, key), key, "left_semi")


def _extra_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every copy beyond the first of each repeated key (copies are identical rows)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.select(*keys, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")) \
                 .drop("_copy")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each stored constraint, one row per rule (0 when clean)."""
    c = Collection.read(spark, root)
    b, t, fav = c.bookmarks, c.tags, c.favorites
    any_null = F.col("id").isNull() | F.col("url").isNull() | F.col("name").isNull() | \
        F.col("creation_time").isNull() | F.col("description").isNull()
    b_stats = b.agg(F.count_if(any_null).alias("null_field"),
                    F.count_if(F.col("url") == "").alias("empty_url"))
    rep_id = _held_by_others(b.select("id"), "id").agg(F.count(F.lit(1)).alias("repeated_id"))
    rep_url = _held_by_others(b.select("url"), "url").agg(
        F.count(F.lit(1)).alias("repeated_url"))
    t_stats = t.agg(F.count_if(F.col("tag_name").isNull() | F.col("bookmark_id").isNull())
                     .alias("null_tag"),
                    F.count_if(F.col("tag_name") == "").alias("empty_tag"))
    rep_pair = _extra_copies(t, ["tag_name", "bookmark_id"]).agg(
        F.count(F.lit(1)).alias("repeated_tag_pair"))
    ids = b.select(F.col("id").alias("bookmark_id")).where(F.col("bookmark_id").isNotNull())
    orphan = t.join(ids, "bookmark_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_tag"))
    rep_fav = _extra_copies(fav, ["path"]).agg(F.count(F.lit(1)).alias("repeated_favorite"))
    parts = [b_stats, rep_id, rep_url, t_stats, rep_pair, orphan, rep_fav]
    rows = None
    for part in parts:
        longform = part.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(col) for col in part.columns]),
            F.array(*[F.col(col).cast("long") for col in part.columns]))).alias("rule", "n"))
        rows = longform if rows is None else rows.unionByName(longform)
    return rows


CHECK_CONSTRAINTS_SQL = """
SELECT 'null_field' AS rule, count(*)::BIGINT AS n FROM bookmarks
  WHERE id IS NULL OR url IS NULL OR name IS NULL OR creation_time IS NULL OR description IS NULL
UNION ALL SELECT 'empty_url', count(*) FROM bookmarks WHERE url = ''
UNION ALL SELECT 'repeated_id', count(*) FROM bookmarks
  WHERE id IN (SELECT id FROM bookmarks GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'repeated_url', count(*) FROM bookmarks
  WHERE url IN (SELECT url FROM bookmarks GROUP BY url HAVING count(*) > 1)
UNION ALL SELECT 'null_tag', count(*) FROM bookmark_tags WHERE tag_name IS NULL OR bookmark_id IS NULL
UNION ALL SELECT 'empty_tag', count(*) FROM bookmark_tags WHERE tag_name = ''
UNION ALL SELECT 'repeated_tag_pair', coalesce(sum(n - 1), 0) FROM
  (SELECT count(*) AS n FROM bookmark_tags GROUP BY tag_name, bookmark_id)
UNION ALL SELECT 'orphan_tag', count(*) FROM bookmark_tags
  WHERE bookmark_id NOT IN (SELECT id FROM bookmarks WHERE id IS NOT NULL)
UNION ALL SELECT 'repeated_favorite', coalesce(sum(n - 1), 0) FROM
  (SELECT count(*) AS n FROM favorite_paths GROUP BY path)
"""


def clean_collection(c: Collection) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Split each table into kept rows and quarantined rows with a reason."""
    b = c.bookmarks
    any_null = F.col("id").isNull() | F.col("url").isNull() | F.col("name").isNull() | \
        F.col("creation_time").isNull() | F.col("description").isNull()
    rep_id = dealt(stored(_repeated(b, "id")), "id").withColumn("_rid", F.lit(True))
    rep_url = dealt(stored(_repeated(b, "url")), "url").withColumn("_rurl", F.lit(True))
    flagged = b.join(rep_id, "id", "left").join(rep_url, "url", "left")
    reason = (F.when(any_null, F.lit("null field"))
               .when(F.col("url") == "", F.lit("empty url"))
               .when(F.col("_rid").isNotNull(), F.lit("repeated id"))
               .when(F.col("_rurl").isNotNull(), F.lit("repeated url")))
    flagged = flagged.select(*b.columns, reason.alias("reason"))
    kept_b = flagged.where(F.col("reason").isNull()).drop("reason")
    bad_b = flagged.where(F.col("reason").isNotNull())

    t = c.tags
    kept_ids = dealt(stored(kept_b.select(F.col("id").alias("bookmark_id"))), "bookmark_id")
    t_reason = (F.when(F.col("tag_name").isNull() | F.col("bookmark_id").isNull(),
                       F.lit("null field"))
                 .when(F.col("tag_name") == "", F.lit("empty tag")))
    t_flag = t.select("tag_name", "bookmark_id", t_reason.alias("reason"))
    t_ok = t_flag.where(F.col("reason").isNull()).drop("reason")
    t_orphan = t_ok.join(kept_ids, "bookmark_id", "left_anti") \
                   .select("tag_name", "bookmark_id", F.lit("no bookmark").alias("reason"))
    t_attached = t_ok.join(kept_ids, "bookmark_id", "left_semi")
    kept_t = t_attached.dropDuplicates(["tag_name", "bookmark_id"])
    t_extra = _extra_copies(t_attached, ["tag_name", "bookmark_id"]) \
        .withColumn("reason", F.lit("repeated pair"))
    bad_t = (t_flag.where(F.col("reason").isNotNull()).unionByName(t_orphan)
                   .unionByName(t_extra))

    fav = c.favorites
    kept_f = fav.where(F.col("path").isNotNull()).dropDuplicates(["path"])
    bad_f = (fav.where(F.col("path").isNull()).withColumn("reason", F.lit("null field"))
                .unionByName(_extra_copies(fav.where(F.col("path").isNotNull()), ["path"])
                             .withColumn("reason", F.lit("repeated path"))))
    return {"bookmarks": (kept_b, bad_b), "bookmark_tags": (kept_t, bad_t),
            "favorite_paths": (kept_f, bad_f)}


def load_collection(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read the collection with its fixed schema, quarantine broken rows, write a clean snapshot.

    Writes ``<out>/snapshot/<table>``, ``<out>/quarantine/<table>`` (with a
    reason column) and ``<out>/snapshot/high_water_mark``; returns per-table
    counts read back from what was written.
    """
    c = Collection.read(spark, root)
    out = new_work_dir(spark, "load_collection", out_dir)
    parts = clean_collection(c)
    snap = f"{out}/snapshot"
    counts = None
    for name, (kept, bad) in parts.items():
        kept.write.mode("error").parquet(f"{snap}/{name}")
        bad.write.mode("error").parquet(f"{out}/quarantine/{name}")
    snapshots.write_high_water_mark(c, snap)
    raw = {"bookmarks": c.bookmarks, "bookmark_tags": c.tags, "favorite_paths": c.favorites}
    for name in parts:
        read = raw[name].agg(F.count(F.lit(1)).alias("rows_read"))
        kept = spark.read.parquet(f"{snap}/{name}").agg(F.count(F.lit(1)).alias("rows_kept"))
        stats = read.select(F.lit(name).alias("table_name"), "rows_read").join(
            kept.select(F.lit(name).alias("table_name"), "rows_kept"), "table_name")
        counts = stats if counts is None else counts.unionByName(stats)
    return counts.withColumn("rows_quarantined", F.col("rows_read") - F.col("rows_kept"))


LOAD_COLLECTION_SQL = """
WITH bad_id AS (SELECT id FROM bookmarks GROUP BY id HAVING count(*) > 1),
bad_url AS (SELECT url FROM bookmarks GROUP BY url HAVING count(*) > 1),
kb AS (SELECT * FROM bookmarks WHERE id IS NOT NULL AND url IS NOT NULL AND name IS NOT NULL
       AND creation_time IS NOT NULL AND description IS NOT NULL AND url <> ''
       AND id NOT IN (SELECT id FROM bad_id) AND url NOT IN (SELECT url FROM bad_url)),
kt AS (SELECT DISTINCT tag_name, bookmark_id FROM bookmark_tags
       WHERE tag_name IS NOT NULL AND tag_name <> '' AND bookmark_id IN (SELECT id FROM kb)),
kf AS (SELECT DISTINCT path FROM favorite_paths WHERE path IS NOT NULL)
SELECT 'bookmarks' AS table_name, (SELECT count(*) FROM bookmarks)::BIGINT AS rows_read,
       (SELECT count(*) FROM kb)::BIGINT AS rows_kept,
       ((SELECT count(*) FROM bookmarks) - (SELECT count(*) FROM kb))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'bookmark_tags', (SELECT count(*) FROM bookmark_tags), (SELECT count(*) FROM kt),
       (SELECT count(*) FROM bookmark_tags) - (SELECT count(*) FROM kt)
UNION ALL
SELECT 'favorite_paths', (SELECT count(*) FROM favorite_paths), (SELECT count(*) FROM kf),
       (SELECT count(*) FROM favorite_paths) - (SELECT count(*) FROM kf)
"""


def export_rows(bookmarks: DataFrame, tags: DataFrame) -> DataFrame:
    """Bookmarks in the eight-column exchange layout, private ones included."""
    rows = tagsets.with_tags(bookmarks, tags)
    empty = F.lit("")
    return rows.select(F.col("name").alias("title"), F.col("description").alias("note"),
                       empty.alias("excerpt"), "url",
                       F.array_join("tags", ",").alias("tags"),
                       F.col("creation_time").cast("long").alias("created"),
                       empty.alias("cover"), empty.alias("highlights"))


def export_csv(spark: SparkSession, root: str, out_dir: str | None = None,
               include_private: bool = True) -> DataFrame:
    """Export every bookmark as CSV with a header; returns the rows read back from the file.

    Fields holding commas, quotes or newlines are quoted, quotes doubled, and
    leading or trailing spaces kept, so the file reads back to the same rows.
    """
    c = Collection.read(spark, root)
    rows = c.bookmarks if include_private else tagsets.visible(c.bookmarks, c.tags)
    folder = new_work_dir(spark, "export_csv", out_dir)
    snapshots.write_csv(export_rows(rows, c.tags), folder)
    return snapshots.read_csv(spark, folder, export_schema())


def export_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField(n, T.LongType() if n == "created" else T.StringType(),
                                       True) for n in CSV_COLUMNS])


EXPORT_CSV_SQL = """
WITH ts AS (SELECT bookmark_id, list_sort(list_distinct(list(tag_name))) AS tags
            FROM bookmark_tags GROUP BY bookmark_id)
SELECT b.name AS title, b.description AS note, '' AS excerpt, b.url,
       array_to_string(coalesce(ts.tags, []::VARCHAR[]), ',') AS tags,
       b.creation_time::BIGINT AS created, '' AS cover, '' AS highlights
FROM bookmarks b LEFT JOIN ts ON ts.bookmark_id = b.id
"""
