"""Toxicity classifier: a small convolutional network over hashed words.

A word's embedding is the sum of two learned vectors, one for the whole word
and one for its first bytes, so inflected forms share what was learned.
Filters of one, two and three words slide over the document; the strongest
response of each filter feeds a logistic output.

Every labelled document takes part in training.  In each of ``ROUNDS`` rounds
the tasks train copies of the model on their own documents, and the mean of
their changes goes into the next round.  Both classes weigh the same.  Words
seen in fewer than ``MIN_SEEN`` documents have no vector.

A fifth of the labelled documents is set aside to calibrate one threshold for
each language; languages without enough of it, and null, use a common threshold.
The language never enters the score.  Null or empty texts are scored as one
unknown word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.examples import agreed_labels
from linkhoard.llm.words import ALPHANUMERIC, batches_of, split_words, utf8
from linkhoard.runtime import new_work_dir

BUCKETS = 1 << 16          # for whole words, and as many for word openings
OPENING = 4                # bytes
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8                # of each width
ROUNDS = 3
STEPS = 1_200              # batches of documents at least; few documents are used again
PER_TASK = 10_000          # documents at least, so that models are few against the texts
BATCH = 32
RATE = 0.05
MIN_SEEN = 5
DROPPED = 0.3              # share of words hidden at each step, so no single word decides
PAD = 2 * BUCKETS          # has a zero vector
UNIT = 2.0 ** -16          # of summed changes: whole numbers add up alike in any order


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two buckets for each word, padded after every document; documents' starts and ends."""
    words = split_words(*utf8(column), ALPHANUMERIC, head=OPENING)
    counts = np.diff(words.bounds)
    room = np.maximum(counts, 1) + max(WIDTHS) - 1
    starts = np.cumsum(room) - room
    buckets = np.full((int(room.sum()), 2), PAD, np.int32)
    at = np.arange(len(words.hashes)) + np.repeat(starts - words.bounds[:-1], counts)
    buckets[at, 0] = words.hashes % np.uint64(BUCKETS)
    buckets[at, 1] = words.heads % np.uint64(BUCKETS) + np.uint64(BUCKETS)
    return buckets, starts, starts + np.maximum(counts, 1)


def word_pairs(column: pa.Array) -> list[np.ndarray]:
    """The buckets of each document, padding included."""
    buckets, starts, ends = word_buckets(column)
    return [buckets[a:b + max(WIDTHS) - 1] for a, b in zip(starts, ends)]


class ConvolutionalModel:
    """Embeddings, filters and output layer, each with its sum of squared gradients."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (PAD + 1, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32)
                        for w in WIDTHS]
        self.output = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.squares = [np.full(w.shape, 1e-6, np.float32) for w in self.weights()]

    def weights(self) -> list[np.ndarray]:
        return [*self.filters, self.output, self.bias, self.vectors]

    def state(self) -> np.ndarray:
        """All weights and squares in one row."""
        return np.concatenate([x.ravel() for x in (*self.weights(), *self.squares)])

    def load(self, state: np.ndarray) -> None:
        at = 0
        for x in (*self.weights(), *self.squares):
            x[...] = state[at:at + x.size].reshape(x.shape)
            at += x.size

    def _step(self, k: int, gradient: np.ndarray, rows=...) -> None:
        values, squares = self.weights()[k], self.squares[k]
        squares[rows] += gradient ** 2
        values[rows] -= RATE * gradient / np.sqrt(squares[rows])

    def train(self, documents: list[np.ndarray], labels: np.ndarray, weights: np.ndarray,
              known: np.ndarray, passes: int, rng: np.random.Generator) -> None:
        """``documents``: bucket pairs of each document, padding included; ``weights``:
        of each class; ``known``: buckets that have vectors."""
        last = max(WIDTHS) - 1
        for _ in range(passes):
            order = rng.permutation(len(labels))
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                own = np.concatenate([documents[d] for d in batch])
                own = np.where(rng.random(len(own))[:, None] < DROPPED, PAD, own)
                size = np.array([len(documents[d]) for d in batch])
                starts = np.cumsum(size) - size
                words = self.vectors[own].sum(axis=1)
                pooled, best = [], []
                for width, taps in zip(WIDTHS, self.filters):
                    out = sum(words[k:len(words) - width + 1 + k] @ taps[k] for k in range(width))
                    top = np.array([s + out[s:s + n - last].argmax(axis=0)
                                    for s, n in zip(starts, size)])
                    best.append(top)
                    pooled.append(np.take_along_axis(out, top, axis=0))
                pooled = np.concatenate(pooled, axis=1)
                active = np.maximum(pooled, 0)
                error = 1 / (1 + np.exp(-(active @ self.output + self.bias))) - labels[batch]
                error = error * weights[labels[batch]] / len(batch)
                back = np.outer(error, self.output) * (pooled > 0)
                self._step(len(WIDTHS), active.T @ error)
                self._step(len(WIDTHS) + 1, error.sum(keepdims=True))
                rows, steps = [], []
                for i, (width, taps, top) in enumerate(zip(WIDTHS, self.filters, best)):
                    pull = back[:, i * FILTERS:(i + 1) * FILTERS]
                    gradient = np.empty_like(taps)
                    for k in range(width):
                        gradient[k] = np.einsum("bfd,bf->df", words[top + k], pull)
                        push = pull[:, :, None] * taps[k].T[None]
                        rows.append(own[top + k].reshape(-1))
                        steps.append(np.repeat(push.reshape(-1, DIMENSIONS), 2, axis=0))
                    self._step(i, gradient)
                rows, which = np.unique(np.concatenate(rows), return_inverse=True)
                steps, total = np.concatenate(steps), np.empty((len(rows), DIMENSIONS), np.float32)
                for k in range(DIMENSIONS):
                    total[:, k] = np.bincount(which, steps[:, k], len(rows))
                total[~known[rows]] = 0
                self._step(len(WIDTHS) + 2, total, rows)

    def score(self, buckets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of toxicity of each document."""
        words = self.vectors[buckets[:, 0]] + self.vectors[buckets[:, 1]]
        edges, total = np.stack([starts, ends], axis=1).ravel(), np.full(len(starts), self.bias[0])
        for i, (width, taps) in enumerate(zip(WIDTHS, self.filters)):
            size = len(words) - width + 1
            out = sum(words[k:size + k] @ taps[k] for k in range(width))
            out = np.concatenate([out, np.zeros((width, FILTERS), np.float32)])
            pooled = np.maximum(np.maximum.reduceat(out, edges, axis=0)[::2], 0)
            total = total + pooled @ self.output[i * FILTERS:(i + 1) * FILTERS]
        return 1 / (1 + np.exp(-np.clip(total.astype(np.float64), -700, 700)))


def best_threshold(low: np.ndarray, high: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The middle of the gap between scores that gives the best F1.

    Documents come in groups of close scores, from ``low`` to ``high``.
    """
    order = np.argsort(-low, kind="stable")
    low, high, found = low[order], high[order], np.cumsum(toxic[order])
    k = int(np.argmax(2 * found / (np.cumsum(n[order]) + toxic.sum())))
    return float((low[k] + (high[k + 1] if k + 1 < len(low) else 0)) / 2)


def summed(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of what ``work`` makes of the rows of each task, as 32-bit whole numbers."""
    def run(batches):
        part = work(batches).astype(np.int32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], names=["part"])

    return rows.mapInArrow(run, "part binary").rdd \
               .map(lambda r: np.frombuffer(r.part, np.int32)).treeReduce(np.add)


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", language: str = "lang") -> tuple[ConvolutionalModel, dict]:
    """The model and its threshold for each language (``None``: any other)."""
    examples = docs.select(key, F.col(text).alias("text"), F.col(language).alias("language")) \
        .join(agreed_labels(labels, key, label).hint("merge"),     # labels grow with the documents
              F.col(key) == F.col("_id")) \
        .select("text", F.col("_label").cast("int").alias("label"), "language",
                (F.pmod(F.xxhash64("_id"), F.lit(5)) == 4).alias("aside"))
    folder = new_work_dir(docs.sparkSession, "toxicity")       # read once in each round
    examples.write.option("compression", "zstd").parquet(folder)
    examples = docs.sparkSession.read.parquet(folder)
    sizes = {r.label: r["count"] for r in examples.where("not aside").groupBy("label").count().collect()}
    model, thresholds, size = ConvolutionalModel(), {None: 0.5}, sum(sizes.values())
    if not size:
        return model, thresholds
    weights = np.array([size / 2 / max(1, sizes.get(k, 0)) for k in (0, 1)], np.float32)
    passes = -(-STEPS * BATCH // (ROUNDS * size))
    own = examples.where("not aside").select("text", "label").coalesce(-(-size // PER_TASK))

    def count(batches):
        seen = np.zeros(PAD + 1, np.int64)
        for batch in batches_of(batches, "text"):
            for document in word_pairs(batch.column(0)):
                seen[np.unique(document)] += 1
        return np.minimum(seen, MIN_SEEN)

    known = summed(own, count) >= MIN_SEEN
    known[PAD] = False
    model.vectors[~known] = 0
    for turn in range(ROUNDS):
        start = own.sparkSession.sparkContext.broadcast((model.state(), known))

        def learn(batches):
            (before, known), copy = start.value, ConvolutionalModel()
            copy.load(before)
            rng = np.random.default_rng(turn)
            for batch in batches_of(batches, "text"):
                copy.train(word_pairs(batch.column(0)), batch.column(1).to_numpy(), weights, known, passes, rng)
            change = np.rint((copy.state() - before) / UNIT)
            return np.concatenate([change, change != 0])

        change, tasks = summed(own, learn).reshape(2, -1)
        model.load(model.state() + change * UNIT / np.maximum(tasks, 1))
    groups = with_scores(examples.where("aside"), model, "text") \
        .groupBy("language", F.floor(F.col("score") * 10_000).alias("_group")) \
        .agg(F.min("score").alias("low"), F.max("score").alias("high"), F.sum("label").alias("toxic"),
             F.count(F.lit(1)).alias("n")).toPandas()
    for name in {None, *groups["language"]}:
        part = groups if name is None else groups[groups["language"] == name]
        if min(part["toxic"].sum(), (part["n"] - part["toxic"]).sum()) >= 10:
            thresholds[name] = best_threshold(*(part[c].to_numpy() for c in ("low", "high", "toxic", "n")))
    return model, thresholds


def with_scores(docs: DataFrame, model: ConvolutionalModel, text: str) -> DataFrame:
    """``docs`` with ``score``, the probability of toxicity."""
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    parts = docs.sparkSession.sparkContext.broadcast(
        (model.vectors, model.filters, model.output, model.bias))

    def score(batches):
        own = ConvolutionalModel()
        own.vectors, own.filters, own.output, own.bias = parts.value
        for batch in batches_of(batches, text, 2 << 20):
            scores = own.score(*word_buckets(batch.column(batch.schema.get_field_index(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema)


def score_toxicity(docs: DataFrame, model: ConvolutionalModel, thresholds: dict,
                   text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with ``score`` and ``toxic``, whether it reaches its language's threshold.

    They replace columns of these names.
    """
    limit = F.lit(thresholds[None])
    for name, value in thresholds.items():
        if name is not None:
            limit = F.when(F.col(language) == name, value).otherwise(limit)
    return with_scores(docs.drop("score", "toxic"), model, text).withColumn("toxic", F.col("score") >= limit)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document; a third of the ids never lend their labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return score_toxicity(docs, *train_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), F.col("toxic").alias("flagged"))
