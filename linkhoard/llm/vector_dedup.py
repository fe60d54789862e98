"""Embedding near-duplicates: vectors of one label with almost the same direction.

Two vectors link when their labels are equal and not null and their cosine, in
double precision, reaches ``SIMILAR``.  Equal vectors are merged first.  The
others are dealt to shards of about ``SHARD_ROWS`` vectors of one label and
length, and each shard gets a hierarchical navigable small-world graph.  The
vectors of every shard then search every shard of their label, each pair of
shards in a task of its own.  A search whose beam is full of links is repeated
with a wider one, in the end with the whole shard, and so are all searches of a pair of shards whose audit,
an exhaustive search for some of its vectors, finds a nearest neighbour or too many links missing.

Tasks return counts and one connecting link for each vector rather than all
pairs, so a crowd of near copies stays linear.  Vectors that are null, zero or
hold null or non-finite components link with nothing, like those without a
label.  Rows that share an id count once.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkhoard.llm.components import components

SIMILAR = 0.98
SHARD_ROWS = 4_000
NEIGHBOURS = 12
BEAM = 24
RECALL = 0.98
AUDITED = 300              # vectors of each shard pair that are searched exhaustively too
BLOCK = 512                # vectors searched at a time


class SmallWorld:
    """Nested graphs over ever fewer vectors; searches descend from the sparsest."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
        self.unit = unit.astype(np.float32)
        draw = np.random.default_rng(seed).random(len(vectors))
        height = (-np.log(draw + 1e-12) / np.log(NEIGHBOURS)).astype(int)
        order = np.argsort(-height, kind="stable")
        self.start, self.layers = order[0], []
        for level in range(height.max(), -1, -1):
            members = order[height[order] >= level]
            self.layers.append(np.full((len(vectors), 2 * NEIGHBOURS), -1, np.int32))
            done = 1
            while done < len(members):       # batches grow with the graph
                batch = members[done:done + min(BLOCK, max(8, done))]
                self._insert(batch, members[:done])
                done += len(batch)

    def _insert(self, batch: np.ndarray, inside: np.ndarray) -> None:
        found, score = self.search(self.unit[batch], BEAM)
        among = self.unit[batch] @ self.unit[batch].T
        np.fill_diagonal(among, -2)
        among[np.triu_indices(len(batch))] = -2              # earlier ones of the batch only
        near = np.argsort(-among, axis=1)[:, :BEAM]
        score = np.concatenate([score, np.take_along_axis(among, near, 1)], axis=1)
        found = np.where(score > -2, np.concatenate([found, batch[near]], axis=1), -1)
        links = self._spread(batch, found, score, NEIGHBOURS)
        graph = self.layers[-1]
        graph[batch, :NEIGHBOURS] = links
        source, target = np.repeat(batch, NEIGHBOURS), links.ravel()
        source, target = source[target >= 0], target[target >= 0]
        changed, which = np.unique(target, return_inverse=True)
        order = np.argsort(which, kind="stable")
        place = np.arange(len(which)) - np.searchsorted(which[order], which[order])
        width = 2 * NEIGHBOURS + int(place.max(initial=0)) + 1
        offer = np.full((len(changed), width), -1, np.int64)
        offer[:, :2 * NEIGHBOURS] = graph[changed]
        offer[which[order], 2 * NEIGHBOURS + place] = source[order]
        score = np.einsum("bmd,bd->bm", self.unit[offer], self.unit[changed])
        graph[changed] = self._spread(changed, offer, np.where(offer < 0, -2, score), 2 * NEIGHBOURS)

    def _spread(self, nodes, found, score, most):
        """Up to ``most`` neighbours: first those nearer to the node than to one another."""
        order = np.argsort(-score, axis=1)[:, :2 * BEAM]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        own = self.unit[found]
        between = own @ own.transpose(0, 2, 1)
        good = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            crowded = (good[:, :k] & (between[:, k, :k] >= score[:, k, None])).any(axis=1)
            good[:, k] = (found[:, k] >= 0) & ~crowded
        order = np.argsort(np.where(found < 0, 2, ~good), axis=1, kind="stable")[:, :most]
        links = np.take_along_axis(found, order, 1)
        return np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors found for each query, best first, and their cosines."""
        rows = np.arange(len(queries))
        best = np.full((len(queries), 1), self.start)
        for graph in self.layers:
            width = beam if graph is self.layers[-1] else 4
            best = best[:, :width]
            score = np.einsum("bmd,bd->bm", self.unit[best], queries)
            score[best < 0] = -2
            seen = np.zeros((len(queries), len(self.unit) + 1), bool)
            np.put_along_axis(seen, best, True, axis=1)
            fresh = score > -2
            while True:
                active = np.flatnonzero(fresh.any(axis=1))
                if not len(active):
                    break
                pick = fresh[active].argmax(axis=1)          # beams are sorted: the best comes first
                fresh[active, pick] = False
                near = graph[best[active, pick]]
                known = seen[active[:, None], near] | (near < 0)
                seen[active[:, None], near] = True
                value = np.einsum("bmd,bd->bm", self.unit[near], queries[active])
                value[known] = -2
                value = np.concatenate([score[active], value], axis=1)
                order = np.argsort(-value, axis=1)[:, :width]
                take = lambda x, y: np.take_along_axis(np.concatenate([x, y], axis=1), order, 1)
                mine = take(best[active], near)
                new = take(fresh[active], ~known)
                if mine.shape[1] > best.shape[1]:
                    grow = ((0, 0), (0, mine.shape[1] - best.shape[1]))
                    best = np.pad(best, grow, constant_values=-1)
                    score = np.pad(score, grow, constant_values=-2)
                    fresh = np.pad(fresh, grow)
                best[active], score[active] = mine, np.take_along_axis(value, order, 1)
                fresh[active] = new & (score[active] > -2)
        return np.where(score > -2, best, -1), score


def _links(graph: SmallWorld, queries: np.ndarray, similar: float) -> np.ndarray:
    """Which queries link with which vectors of the graph, as a matrix."""
    def exact(q, v):
        a, b = queries[q].astype(np.float64), graph.vectors[v].astype(np.float64)
        return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)) >= similar

    unit = queries / np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
    unit, nearly = unit.astype(np.float32), similar - 1e-5
    linked = np.zeros((len(queries), len(graph.unit)), bool)

    def search(rows, beam):
        while len(rows):
            if beam * 16 > len(graph.unit):      # as wide as that, comparing with all is cheaper
                found = np.broadcast_to(np.arange(len(graph.unit)), (len(rows), len(graph.unit)))
                score, beam = unit[rows] @ graph.unit.T, len(graph.unit)
            else:
                found, score = graph.search(unit[rows], beam)
            hit = score >= nearly
            q, v = np.repeat(rows, hit.sum(1)), found[hit]
            right = exact(q, v)
            linked[q[right], v[right]] = True
            # where all of the beam links, there may be more
            rows, beam = rows[hit.all(axis=1) & (beam < len(graph.unit))], beam * 4

    audited, beam = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int)), BEAM
    score = unit[audited] @ graph.unit.T
    q, v = np.nonzero(score >= nearly)
    due = exact(audited[q], v).sum()
    itself = audited if queries is graph.vectors else np.full(len(audited), -1)
    score[np.flatnonzero(itself >= 0), itself[itself >= 0]] = -2
    nearest = score.max(axis=1)
    while beam * 16 <= len(graph.unit):          # few vectors may link, but each has a nearest one
        found, score = graph.search(unit[audited], beam)
        score[found == itself[:, None]] = -2
        if (score.max(axis=1) >= nearest - 1e-5).all():      # a few missing ones would be chance
            break
        beam *= 4
    search(audited, beam)
    while linked[audited].sum() < RECALL * due and beam < len(graph.unit):
        beam *= 2
        search(audited, beam)
    for at in range(0, len(queries), BLOCK):
        search(np.arange(at, min(len(queries), at + BLOCK)), beam)
    return linked


def _anchors(linked: np.ndarray, same: bool) -> np.ndarray:
    """A vector that stands for each one's component; rows of the matrix come before columns."""
    rows, columns = linked.shape
    anchor = np.full(rows + (0 if same else columns), -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        front = np.array([first])
        while len(front := front[anchor[front] < 0]):
            anchor[front] = first
            reached = np.flatnonzero(linked[front].any(axis=0))
            if not same:
                reached = reached[anchor[rows + reached] < 0]
                anchor[rows + reached] = first
                reached = np.flatnonzero(linked[:, reached].any(axis=1))
            front = reached
    return anchor


def _build(table: pa.Table) -> pa.Table:
    """The graph of one shard."""
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    shard = (table["node"].to_numpy(), table["copies"].to_numpy(),
             SmallWorld(flat.reshape(table.num_rows, -1)))
    return table.slice(0, 1).select(["label", "size", "shard", "shards"]).append_column(
        "graph", pa.array([cloudpickle.dumps(shard)], pa.binary()))


def _search(table: pa.Table, similar: float) -> pa.Table:
    """The links between two shards, or within one, summed up for each vector."""
    shards = [pickle.loads(x) for x in table["graph"].to_pylist()]
    (ids, copies, own), (others, other_copies, graph) = shards[0], shards[-1]
    linked, same = _links(graph, own.vectors, similar), len(shards) == 1
    if same:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    links = linked @ other_copies
    if not same:
        ids, links = np.concatenate([ids, others]), np.concatenate([links, copies @ linked])
    anchor = _anchors(linked, same)
    known = anchor >= 0
    return pa.table({"node": ids[known], "links": links[known].astype(np.int64),
                     "anchor": ids[anchor[known]]})


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label", similar: float = SIMILAR) -> DataFrame:
    """Per vector: ``key, n_links`` (other vectors linked directly) and ``component_id``."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                          F.col(vector).cast("array<float>").alias("embedding"))
    sound = F.expr("label is not null and id is not null and exists(embedding, x -> x != 0) and "
                   "forall(embedding, x -> x is not null and not isnan(x) "
                   "and abs(x) < double('infinity'))")
    nodes = rows.where(sound).groupBy("label", "embedding") \
                .agg(F.min("id").alias("node"), F.count_distinct("id").alias("copies")).checkpoint()
    sized = nodes.withColumn("size", F.size("embedding"))
    shards = sized.groupBy("label", "size") \
                  .agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards"))
    graphs = sized.join(shards, ["label", "size"]) \
                  .withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int")) \
                  .groupBy("label", "size", "shard") \
                  .applyInArrow(_build, "label string, size int, shard int, shards int, graph binary") \
                  .checkpoint()
    found = graphs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))) \
                  .groupBy("label", "size", F.least("shard", "other").alias("low"),
                           F.greatest("shard", "other").alias("high")) \
                  .applyInArrow(lambda table: _search(table, similar),
                                "node long, links long, anchor long").checkpoint()
    component = components(found.select(F.col("node").alias("a"), F.col("anchor").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(component, "node", "left") \
                 .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, (rows["label"] == known["_label"])
                     & (rows["embedding"] == known["_embedding"]), "left") \
               .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the stored embeddings; the first of each component is kept."""
    found = similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
