"""linkhoard: a Spark engine for large collections of tagged links.

The collection is three tables (``bookmarks``, ``bookmark_tags``,
``favorite_paths``) plus logs of requests that change or query it.  Every
operation is a DataFrame transformation: listings, tag counts, search with
highlights, bulk ingest of link dumps, edits, tag changes, exports and
Structured Streaming forms of the changes.

Packages:

* ``sources``   - readers with fixed schemas, link-dump parsing, snapshots.
* ``functions`` - Column expressions (tag splitting, case folding, trigram
  windows, highlighting, local time).
* ``operators`` - reusable DataFrame operators (tag sets, visibility,
  distributed ranking, tag-event replay, search, ingest, edits).
* ``plans``     - the named jobs; each takes ``(spark, root)`` where ``root``
  is a folder holding the tables as ``<name>.parquet``.
* ``streaming`` - micro-batch versions of the change jobs.
"""

__version__ = "0.1.0"
