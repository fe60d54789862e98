"""Quality classifier: supervised subword embeddings.

Every word and every run of three or four bytes of a text is a hashed feature
with a learned vector.  A document is the average of its vectors; a softmax
layer turns it into class probabilities.  Vectors and output layer are trained
together by stochastic gradient descent, document by document, on a bounded
sample of labelled documents (``PER_CLASS`` of each class).

For scoring, each vector is multiplied by the output layer once, so a feature
costs one lookup.  A word that repeats the one before it counts as a feature
of its own kind.  Null or empty texts have no features and get the score of
the output layer alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.examples import labelled_sample
from linkhoard.llm.words import NOT_BLANK, batches_of, split_words, utf8

BUCKETS = 1 << 17          # hashed features of each kind: words, three bytes, four bytes
DIMENSIONS = 8
PER_CLASS = 2_500
EPOCHS = 8
RATE = 0.5


def features(column: pa.Array):
    """For each kind of feature: buckets in reading order, and each document's bounds."""
    data, offsets = utf8(column)
    words = split_words(data, offsets, NOT_BLANK, fold=False)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    yield np.where(again, 0, words.hashes % np.uint64(BUCKETS)).astype(np.int64), words.bounds
    wide = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    for kind, size in ((1, 3), (2, 4)):
        gram = np.zeros(len(data), np.uint32)
        for k in range(size):
            gram = (gram + wide[k:k + len(data)] + np.uint32(1)) * np.uint32(0x9E3779B1)
        short = (offsets[1:, None] - np.arange(1, size)).ravel()     # would run into the next text
        gram = (gram >> np.uint32(15)).astype(np.int64) + kind * BUCKETS
        gram[short[short >= np.repeat(offsets[:-1], size - 1)]] = kind * BUCKETS
        yield gram, offsets


class SubwordModel:
    """Feature vectors and a two-class softmax layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-0.5, 0.5, (3 * BUCKETS, DIMENSIONS)).astype(np.float32)
        self.output = np.zeros((DIMENSIONS, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def train(self, documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """``documents``: distinct buckets and their weights, which sum to 1."""
        rng = np.random.default_rng(1)
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for d in rng.permutation(len(labels)):
                buckets, weights = documents[d]
                own = self.vectors[buckets]
                mean = weights @ own
                score = mean @ self.output + self.bias
                error = np.exp(score - score.max())
                error /= error.sum()
                error[labels[d]] -= 1
                back = self.output @ error
                self.output -= rate * np.outer(mean, error)
                self.bias -= rate * error
                # a feature's share of the average is tiny: its step is scaled back up
                self.vectors[buckets] = own - rate * 20 * np.outer(weights, back)

    def folded(self) -> tuple[np.ndarray, float]:
        """Each feature's pull towards class 1, and that of an empty document."""
        pull = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        return pull.astype(np.float32), float(self.bias[1] - self.bias[0])


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", per_class: int = PER_CLASS) -> SubwordModel:
    """Train on a sample of the labelled documents."""
    def count(batches):
        for batch in batches_of(batches, "text"):
            kinds, rows = list(features(batch.column(0))), []
            for d in range(batch.num_rows):
                parts = [np.unique(f[b[d]:b[d + 1]], return_counts=True) for f, b in kinds]
                rows.append((np.concatenate([x[0] for x in parts]),
                             np.concatenate([x[1] / max(1, 3 * x[1].sum()) for x in parts])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([x[0] for x in rows], pa.list_(pa.int32())),
                 pa.array([x[1] for x in rows], pa.list_(pa.float32()))],
                names=["label", "buckets", "weights"])

    sample = labelled_sample(docs.select(key, F.col(text).alias("text")), labels, key, label,
                             per_class).select("text", F.col("_label").cast("int"))
    table = sample.mapInArrow(count, "label int, buckets array<int>, weights array<float>").toArrow()
    model = SubwordModel()
    documents = [(b.values.to_numpy(), w.values.to_numpy())
                 for b, w in zip(table["buckets"], table["weights"])]
    model.train(documents, table["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: SubwordModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of class 1; it replaces a column of that name."""
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    weights = docs.sparkSession.sparkContext.broadcast(model.folded())

    def score(batches):
        pull, bias = weights.value
        for batch in batches_of(batches, text, 2 << 20):
            total = np.full(batch.num_rows, bias)
            for buckets, bounds in features(batch.column(batch.schema.get_field_index(text))):
                sums = np.concatenate([[0], np.cumsum(pull[buckets], dtype=np.float64)])[bounds]
                total += np.diff(sums) / np.maximum(1, 3 * np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))],
                names=schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every stored document; a fifth of the ids never lend their labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
