"""Labelled documents for training classifiers: all of them, or bounded samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agreed_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """``_id, _label`` of every id with one 0/1 label.

    Ids labelled both ways, and null ids or labels, are left out.
    """
    return labels.where(F.col(key).isNotNull()).groupBy(key) \
                 .agg(F.min(label).alias("_label"), F.max(label).alias("_most")) \
                 .where("_label = _most and _label in (0, 1)").select(F.col(key).alias("_id"), "_label")


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str,
                    per_class: int) -> DataFrame:
    """``docs`` with 0/1 ``label``, at most about ``per_class`` documents of each class.

    The same documents are drawn on every run: those with the smallest hashes
    of their ids.  Ids labelled both ways, and null ids or labels, are left out.
    """
    known = agreed_labels(labels, key, label)
    drawn = reduce(DataFrame.unionByName, (
        known.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        for k in (0, 1)))
    return docs.join(F.broadcast(drawn), docs[key] == F.col("_id")).drop("_id")
