"""Line deduplication: drop lines that many documents repeat.

A line's key is the line without blanks at both ends, A-Z in lower case.  A
key of at least ``min_chars`` characters that occurs in at least
``min_documents`` documents keeps its lines in one document only, the one with
the largest id; everywhere else they go.

Documents pass in batches, largest ids first.  :class:`LineRuns` remembers the
lines met so far as sorted runs of hashes, each with the document that keeps it.
Each batch is merged against the runs: lines that no run holds stay where they
are and form a run of their own, the others only count.  Runs are compacted
level by level, so few are ever read.  The runs say in the end which lines repeat.

Null or empty texts are one empty line.  Rows that share an id count as one
document.  A row without an id takes no part and keeps all its lines.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.words import batches_of
from linkhoard.runtime import checkpoint_root

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FAN_IN = 2                 # runs of one level that are merged into one of the next
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key; None if the key is too short to count."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class LineRuns:
    """Sorted runs of line hashes: ``line``, its ``keeper`` and the ``documents`` of its first batch.

    A line is in one run at most.  Runs are Parquet folders below ``folder``;
    level 0 holds those of single batches, each higher level merged ones.
    Documents of later batches are counted beside the runs.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = FAN_IN):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[str]] = [[]]
        self.counts: list[str] = []

    def _write(self, lines: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-{uuid.uuid4().hex}"
        lines.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def lines(self) -> DataFrame | None:
        """All lines met so far; None before the first batch."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, batch: DataFrame) -> None:
        """Take in a batch (``line, doc``): new lines go to its largest document."""
        own, met = batch.groupBy("line").agg(F.max("doc").alias("keeper"), F.count(F.lit(1)).alias("documents")), self.lines()
        if met is not None:
            own = own.checkpoint()
            met = met.select("line").hint("merge")
            self.counts.append(f"{self.folder}/counts-{len(self.counts)}")
            own.join(met, "line", "left_semi").select("line", "documents").write.parquet(self.counts[-1])
            own = own.join(met, "line", "left_anti")
        self._write(own, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                self._write(self.spark.read.parquet(*runs).repartition("line"), level + 1)
                self.levels[level] = []

    def repeated(self, least: int) -> DataFrame:
        """``line, keeper`` for lines in at least ``least`` documents, stored."""
        lines = self.lines()
        if self.counts:
            later = self.spark.read.parquet(*self.counts).groupBy("line").agg(F.sum("documents").alias("later"))
            lines = lines.join(later, "line", "left").fillna(0, ["later"]) \
                         .withColumn("documents", F.col("documents") + F.col("later"))
        lines.where(F.col("documents") >= least).select("line", "keeper").write.parquet(f"{self.folder}/repeated")
        return self.spark.read.parquet(f"{self.folder}/repeated")


def _line_places(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """``line, doc`` for every countable line, once per row."""
    schema = T.StructType([T.StructField("line", T.BinaryType()),
                           T.StructField("doc", docs.schema[key].dataType)])

    def places(batches):
        for batch in batches_of(batches, "text"):
            lines, rows = [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                own = {line_key(x, min_chars) for x in (value or "").encode().split(b"\n")
                       if len(x) >= min_chars} - {None}
                lines += own
                rows += [row] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64()))],
                names=["line", "doc"])

    return docs.where(F.col(key).isNotNull()) \
               .select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(places, schema)


def batched_places(docs: DataFrame, key: str, text: str, min_chars: int, batches: int) -> DataFrame:
    """``line, doc, batch``, once per document; batch 0 has the largest ids."""
    parts = max(batches, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return _line_places(docs, key, text, min_chars).checkpoint().repartitionByRange(parts, F.desc("doc")) \
        .withColumn("batch", F.floor(F.spark_partition_id() * batches / parts)) \
        .distinct().checkpoint()             # ranges are drawn from a sample: they must not change


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    The counts replace columns of these names.
    """
    spark, docs = docs.sparkSession, docs.drop("n_lines", "n_dropped")
    folder = f"{checkpoint_root(spark)}/line-runs-{uuid.uuid4().hex}"
    places, runs = batched_places(docs, key, text, min_chars, batches), LineRuns(spark, folder)
    for batch in range(batches):
        runs.add(places.where(F.col("batch") == batch).select("line", "doc"))
    surplus = places.join(runs.repeated(min_documents), "line").where("doc != keeper") \
                    .groupBy("doc").agg(F.collect_list("line").alias("_surplus"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])

    def drop(batches):
        for batch in batches_of(batches, text):
            at = batch.schema.get_field_index(text)
            texts, n_lines, n_dropped = [], [], []
            for value, surplus in zip(batch.column(at).to_pylist(), batch.column(-1).to_pylist()):
                lines = (value or "").encode().split(b"\n")
                surplus = set(surplus or ())
                kept = [x for x in lines if len(x) < min_chars
                        or line_key(x, min_chars) not in surplus] if surplus else lines
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                texts.append(b"\n".join(kept).decode() if n_dropped[-1] else value)
            columns = list(batch.columns)[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                names=schema.names)

    return docs.join(surplus.withColumnRenamed("doc", "_doc"), F.col(key) == F.col("_doc"), "left") \
               .select(*docs.columns, "_surplus").mapInArrow(drop, schema)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the hash of what remains of every stored document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
