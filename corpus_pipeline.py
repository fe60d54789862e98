"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps;
``root`` is the folder of the stored tables, which also holds the quality
labels and the benchmark.  ``run`` writes every stage's result below
``spark.checkpoint.dir`` and reads it again for the next one, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkhoard.llm import decontamination, line_dedup, ngram_join, piece_encoding, quality
from linkhoard.runtime import checkpoint_root

LEAST_QUALITY = 0.3


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs``.

    Columns besides id and text are renamed meanwhile, so that none is lost to
    an operator's own; ``n_chars`` is measured again.
    """
    aside = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    changed = change(docs.withColumnsRenamed(aside)).select(
        *(F.col(aside.get(c, c)).alias(c) for c in docs.columns))
    if "n_chars" in aside:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(size))
    return changed


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are scored too."""
    def good(rows: DataFrame) -> DataFrame:
        model = quality.train_quality(rows, spark.read.parquet(f"{root}/labels.parquet"))
        return quality.score_quality(rows, model).where(F.col("score") >= LEAST_QUALITY)

    return _changed(docs, good)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many documents repeat; null texts stay null."""
    return _changed(docs, line_dedup.drop_repeated_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word runs that overlap by 80 %.

    Texts without words are copies of nothing.
    """
    return _changed(docs, ngram_join.keep_one_of_each)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items; null texts stay null."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return _changed(docs, lambda rows: decontamination.cut_passages(rows, items))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of what remains; the tokenizer lies in the folder ``TOKENIZER_DIR`` names.

    Null and empty texts have none.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    return piece_encoding.encode_documents(docs.select("doc_id", "text"), model) \
        .select("doc_id", "piece_ids")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("decontamination", cut_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; one row of token ids per document kept."""
    if not os.environ.get("TOKENIZER_DIR"):      # known before the first stage runs, not after hours
        raise RuntimeError("set TOKENIZER_DIR to the folder of the tokenizer files")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
