"""Readers for the stored collection and the request logs.

Every table lives in a folder as ``<name>.parquet`` and is read with its fixed
schema from :mod:`linkhoard.schemas`.  Request logs may hold retried rows,
exact copies sharing a ``seq``; :func:`requests` keeps one row per ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkhoard import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its fixed schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def requests(spark: SparkSession, root: str, name: str, key: str = "seq") -> DataFrame:
    """A request log with retried copies collapsed to one row per ``key``.

    Copies are exact, so any survivor is the request.  ``dropDuplicates`` is a
    hash aggregate with a map-side combine: a key repeated many times is
    reduced before the shuffle.
    """
    return read_table(spark, root, name).dropDuplicates([key])


@dataclass(frozen=True)
class Collection:
    """The stored snapshot: bookmarks, their tags and the saved favorites."""

    bookmarks: DataFrame
    tags: DataFrame
    favorites: DataFrame

    @staticmethod
    def read(spark: SparkSession, root: str) -> "Collection":
        return Collection(
            bookmarks=read_table(spark, root, "bookmarks"),
            tags=read_table(spark, root, "bookmark_tags"),
            favorites=read_table(spark, root, "favorite_paths"),
        )
