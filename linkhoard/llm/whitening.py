"""Whitening: embeddings on the leading principal components, each scaled to variance one.

Entries are first rounded down to multiples of ``1 / scale``, so that sums are
whole numbers.  The components are fitted on each different vector once: they
are the leading eigenvectors of the covariance, found by the Jacobi-Davidson
method.  The covariance is never formed; it is multiplied with a few vectors at
a time, in one pass over the stored vectors (:meth:`Fit.times`).  Small problems
in the search space are solved on the driver: its size depends on the dimension
of the embeddings, not on their number.

Rows whose vector is null or holds null, NaN or infinite entries are left out,
and so are vectors that are not as long as most are.  Repeated rows are each
returned, and count once in the fit.  Components without variance are left
out; with fewer than two different vectors there are none, and no rows.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.runtime import new_work_dir

SCALE = 256
COMPONENTS = 4
BLOCK = 16                 # pairs corrected together; more of them set the wanted ones apart sooner
INNER_STEPS = 3            # products spent on one correction
SPACE = 96                 # largest search space
PRECISION = np.finfo(float).eps
RESULTS = ("component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def whole_numbers(table: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``key, x``: usable vectors times ``scale``, rounded down."""
    value = F.col(vector).cast("array<double>")
    usable = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    lengths = usable.groupBy(F.size(vector).alias("d")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("d")).limit(1).collect()
    return usable.where(F.size(vector) == (common[0].d if common else 0)) \
                 .select(F.col(key).alias("key"), F.transform(value, lambda c: F.floor(c * scale)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class Fit:
    """Sums over the stored, different vectors."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        self.sums = self._total(
            lambda x: [len(x), *map(int, x.sum(axis=0, dtype=object if np.abs(x.astype(float)).max()
                                               > 2 ** 62 / len(x) else np.int64))], "decimal(38,0)")
        self.n = int(self.sums[0]) if len(self.sums) else 0
        self.sums = [int(s) for s in self.sums[1:]]
        self.mean = np.array([s / self.n for s in self.sums])

    def _total(self, part, kind: str = "double") -> np.ndarray:
        """The sum of ``part(vectors)``, a list of numbers, over all vectors."""
        exact = kind != "double"

        def parts(batches):
            total = None
            for batch in batches:
                if len(batch):
                    value = np.array(part(matrix(batch.column(0))), object if exact else float)
                    total = value if total is None else total + value
            if total is not None:
                values = pa.array([Decimal(v) for v in total], pa.decimal128(38, 0)) if exact else pa.array(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], names=["i", "v"])

        rows = self.vectors.mapInArrow(parts, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v"))
        return np.array([r.v for r in sorted(rows.collect())])

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``; vectors are centred before they are multiplied."""
        mean = self.mean

        def product(x):
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return self._total(product).reshape(block.shape) / self.n

    def variance(self) -> float:
        mean = self.mean
        return float(self._total(lambda x: [((x - mean) ** 2).sum()])[0]) / self.n

    def identity_error(self, axes: np.ndarray) -> float:
        """How far the covariance of ``(x - mean) @ axes`` is from the identity at most."""
        mean, k = self.mean, axes.shape[1]

        def moments(x):
            white = (x - mean) @ axes
            return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

        total = self._total(moments) / self.n
        return float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max())


def orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """``block`` made orthonormal and orthogonal to ``others``; dependent columns go."""
    basis = np.hstack(others) if others else np.zeros((len(block), 0))
    first = basis.shape[1]
    for column in block.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - basis @ (basis.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            basis = np.column_stack([basis, column / left])
    return basis[:, first:]


def corrections(times, ritz: np.ndarray, known: np.ndarray, values: np.ndarray, residuals: np.ndarray,
                steps: int = INNER_STEPS) -> np.ndarray:
    """Solve ``(V - value) t = -residual`` for each pair, orthogonal to all ``known`` vectors.

    MINRES: the answer with the least residual among combinations of the
    Lanczos vectors.  All equations take each step together, in one product.
    """
    project = lambda b: b - known @ (known.T @ b)
    k = len(values)
    start = project(-residuals)
    norm = np.linalg.norm(start, axis=0)
    space = [start / np.where(norm > 0, norm, 1)]
    coupling = np.zeros((k, steps + 1, steps))
    for step in range(steps):
        new = project(times(space[-1]) - space[-1] * values)
        for _ in range(2):
            for j, old in enumerate(space):
                part = (old * new).sum(axis=0)
                coupling[:, j, step] += part
                new = new - old * part
        size = np.linalg.norm(new, axis=0)
        alive = size > 1e-14 * values.max()
        coupling[:, step + 1, step] = np.where(alive, size, 0)
        space.append(np.where(alive, new / np.where(alive, size, 1), 0))
    answers = np.zeros_like(ritz)
    for i in range(k):
        target = np.zeros(steps + 1)
        target[0] = norm[i]
        weights = np.linalg.lstsq(coupling[i], target, rcond=1e-14)[0]
        answers[:, i] = sum(w * v[:, i] for w, v in zip(weights, space))
    return answers


def leading_eigenvectors(times, dimension: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator, falling, and their unit eigenvectors.

    A pair is locked once its residual is down to rounding errors; the search
    goes on for the others, orthogonal to it.
    """
    count = min(count, dimension)
    locked, found = np.zeros((dimension, 0)), []
    space = orthonormal(np.random.default_rng(0).normal(size=(dimension, min(dimension, max(BLOCK, count)))))
    image, least, stalled = times(space), np.inf, 0
    while len(found) < count and space.shape[1]:
        wanted = min(max(BLOCK, count) - len(found), space.shape[1])
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn          # Ritz vectors, the largest first
        residuals = image[:, :wanted] - space[:, :wanted] * values[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0)
        largest = max([*found, values[0]])
        stalled = 0 if errors[0] < least / 2 else stalled + 1
        least = min(least, errors[0])
        if errors[0] <= 4 * PRECISION * largest or stalled > 3:     # no product is more exact
            locked = np.column_stack([locked, space[:, 0]])
            found.append(float(values[0]))
            space, image, least, stalled = space[:, 1:], image[:, 1:], np.inf, 0
            continue
        if space.shape[1] > SPACE - wanted:
            space, image = space[:, :2 * wanted], image[:, :2 * wanted]
        answers = corrections(times, space[:, :wanted], np.hstack([locked, space[:, :wanted]]),
                              values[:wanted], residuals)
        new = orthonormal(answers, locked, space)
        if new.shape[1]:
            space, image = np.hstack([space, new]), np.hstack([image, times(new)])
        else:
            stalled += 1
    order = np.argsort(found)[::-1]
    return np.array(found)[order], locked[:, order]


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per usable row of ``table`` and component, with ``key`` and the columns ``RESULTS``.

    ``deviation`` is the squared distance from the mean, times ``n * n``, in
    whole numbers (null if no long holds it); ``explained`` is the component's
    share of the variance, ``identity_error`` that of the whole result.
    """
    spark = table.sparkSession
    schema = T.StructType([table.schema[key], *T.StructType.fromDDL(RESULTS).fields])
    folder = new_work_dir(spark, "whitening")
    vectors = whole_numbers(table, key, vector, scale)
    vectors.select("x").distinct().write.parquet(f"{folder}/fit")
    fit = Fit(spark.read.parquet(f"{folder}/fit"))
    variance = fit.variance() if fit.n > 1 else 0
    if not variance:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenvectors(fit.times, len(fit.mean), components)
    real = values > len(fit.mean) * PRECISION * values[0]
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    error, n, sums, mean = fit.identity_error(axes), fit.n, fit.sums, fit.mean
    k = len(values)

    def results(batches):
        for batch in batches:
            x = matrix(batch.column(1)) if len(batch) else np.zeros((0, len(mean)), np.int64)
            white = (x - mean) @ axes
            far = float(np.abs(x * float(n) - np.array(sums, float)).max(initial=0))
            if far * far * len(mean) < 2 ** 62 and float(np.abs(x).max(initial=0)) * n < 2 ** 62:
                deviation = ((x * n - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviation = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(axis=1)
                deviation = [int(v) if v < 2 ** 63 else None for v in deviation]
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviation, pa.int64()).take(pa.array(rows)),
                 pa.array(white.ravel()), pa.array(np.tile(values / variance, len(x))),
                 pa.array(np.full(len(rows), error))], names=schema.names)

    return vectors.mapInArrow(results, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The stored embeddings on their first four components."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
