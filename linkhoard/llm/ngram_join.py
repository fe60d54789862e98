"""N-gram Jaccard join: documents whose word n-grams overlap almost entirely.

A document is the set of its distinct runs of ``size`` words (A-Z equal a-z; a
document of fewer words is one run; without words it is empty and linked with
nothing).  Two documents link when their sets' Jaccard similarity reaches
``percent`` / 100.

Equal sets are one *class* and are never compared.  Between classes, n-grams
are ordered rare first, and only the first few of a set, its prefix, can lead
to a partner: two similar sets share at least one.  Pairs met through a prefix
n-gram must pass a length filter, a positional filter (the n-grams ahead of
the shared one are not shared) and a suffix filter (the sets' counts in fixed
hash ranges differ by no more than allowed), and are then verified once on
the full sets.

A prefix n-gram may be shared by a great many near copies.  Its list is then
not expanded into pairs: every member is first compared with one central
member, and once the resulting components are known, only members of
different components are compared.  Components come out as if all pairs had
been.

The table of frequent n-grams (``FREQUENT`` rows) only sets the order, so its
bound costs time, never links.  Sets are compared by 64-bit hashes.  Rows that
share an id count as one document; rows without an id are compared, but never
name a component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkhoard.llm.components import components
from linkhoard.llm.words import NOT_BLANK, batches_of, mix, shingles, split_words, utf8

FREQUENT = 1_000_000
CENTRES = 1                # times that lists are compared with one member before pairs are formed
RANGES = 32                # of hashes, for the suffix filter
BROADCAST_IDS = 1_000_000  # ids of documents to compare: more are joined by a shuffle


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each document."""
    grams, bounds = shingles(split_words(*utf8(column), NOT_BLANK), size)
    ordered = [np.sort(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return [x[_first(x)] for x in ordered]


def _first(ordered: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind."""
    return np.concatenate([np.ones(len(ordered[:1]), bool), ordered[1:] != ordered[:-1]])


def _classes(sets: list[np.ndarray]) -> pa.Array:
    """One number for all equal sets; 0 for empty ones."""
    size = np.array([len(x) for x in sets], np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(np.concatenate(sets)))])
    ends = np.cumsum(size).astype(np.int64)
    total = total[ends] - total[ends - size.astype(np.int64)]
    return pa.array(np.where(size > 0, mix(total ^ size), 0).astype(np.uint64).view(np.int64))


def frequent_grams(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, as counted within shards of documents."""
    def count(batches):
        for batch in batches_of(batches, "text", 16 << 20):
            own = _sets(batch.column(0), size)
            grams = np.sort(np.concatenate(own))
            first = np.flatnonzero(_first(grams))
            counts = np.diff(first, append=len(grams))
            often = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[first[often]].view(np.int64)), pa.array(counts[often], pa.int64())],
                names=["gram", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "gram long, n long") \
                  .groupBy("gram").agg(F.sum("n").alias("n"))
    table = counted.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram").toArrow()
    return table["gram"].to_numpy().view(np.uint64)


def profiles(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Per document: ``id, n`` (size of its set), ``class``, ``prefix`` and counts in hash ranges."""
    frequent = frequent_grams(docs, text, size)
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], order + 1))

    def profile(batches):
        grams, ranks = known.value
        for batch in batches_of(batches, "text"):
            own, prefixes = _sets(batch.column(1), size), []
            for x in own:
                place = np.minimum(np.searchsorted(grams, x), max(0, len(grams) - 1))
                rank = np.where(grams[place] == x, ranks[place], 0) if len(grams) else np.zeros(len(x))
                order = np.lexsort((x, np.where(rank > 0, -rank, -len(grams) - 1)))
                prefixes.append(x[order[:len(x) + 1 - -(-len(x) * percent // 100)] if len(x) else []]
                                .view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in own], pa.int64()),
                 _classes(own),
                 pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array([np.bincount((x >> np.uint64(59)).astype(np.int64), minlength=RANGES)
                           for x in own], pa.list_(pa.int32()))],
                names=["id", "n", "class", "prefix", "ranges"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, n long, class long, prefix array<long>, ranges array<int>"
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")) \
               .mapInArrow(profile, schema).checkpoint()


class _Verifier:
    """Compares pairs of classes on their full sets, each pair once."""

    def __init__(self, texts: DataFrame, known: DataFrame, size: int, percent: int):
        """``texts``: ``id, text``; ``known``: their profiles."""
        self.texts, self.size, self.percent = texts, size, percent
        self.classes = known.select("class", "id", "ranges").where("id is not null") \
                            .dropDuplicates(["class"]).checkpoint()
        self.tested, self.links = None, None

    def _full_sets(self, classes: DataFrame) -> DataFrame:
        """``class, grams`` of the classes, from the text of one document of each."""
        size = self.size

        def full(batches):
            for batch in batches_of(batches, "text"):
                own = _sets(batch.column(0), size)
                yield pa.RecordBatch.from_arrays(
                    [_classes(own), pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))],
                    names=["class", "grams"])

        ids = self.classes.join(classes, "class", "left_semi").select("id").distinct().checkpoint()
        if ids.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        return self.texts.join(ids, "id", "left_semi").select("text") \
                   .mapInArrow(full, "class long, grams array<long>").checkpoint()

    def add(self, pairs: DataFrame) -> None:
        """Verify ``pairs`` (``a, b, na, nb``) that are new."""
        pairs = pairs.distinct()
        if self.tested is not None:
            pairs = pairs.join(self.tested, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        close = pairs
        for side in "ab":
            close = close.join(self.classes.select(F.col("class").alias(side),
                                                   F.col("ranges").alias(f"ranges_{side}")), side)
        apart = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.abs(x - y)),
                            F.lit(0), lambda total, x: total + x)
        close = close.where(apart * (100 + self.percent) <= (F.col("na") + F.col("nb")) *
                            (100 - self.percent)).select("a", "b", "na", "nb").checkpoint()
        sets = self._full_sets(close.select(F.explode(F.array("a", "b")).alias("class")).distinct())
        for side in "ab":
            close = close.join(sets.select(F.col("class").alias(side),
                                           F.col("grams").alias(f"grams_{side}")), side)
        shared = F.size(F.array_intersect("grams_a", "grams_b"))
        links = close.where(shared * 100 >= (F.col("na") + F.col("nb") - shared) * self.percent) \
                     .select("a", "b").checkpoint()
        tested = pairs.select("a", "b")
        self.tested = tested if self.tested is None else self.tested.unionByName(tested)
        self.links = links if self.links is None else self.links.unionByName(links)


def _possible(percent: int):
    """Length and positional filter for two members x and y of a list."""
    return F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and "
                  f"least(x.n - x.pos, y.n - y.pos) * {100 + percent} >= {percent} * (x.n + y.n)")


def _pairs(joined: DataFrame) -> DataFrame:
    swap = F.col("x.class") > F.col("y.class")
    return joined.select(F.when(swap, F.col("y.class")).otherwise(F.col("x.class")).alias("a"),
                         F.when(swap, F.col("x.class")).otherwise(F.col("y.class")).alias("b"),
                         F.when(swap, F.col("y.n")).otherwise(F.col("x.n")).alias("na"),
                         F.when(swap, F.col("x.n")).otherwise(F.col("y.n")).alias("nb"))


def similar_classes(docs: DataFrame, known: DataFrame, key: str, text: str, size: int,
                    percent: int) -> DataFrame:
    """Links between classes that suffice for their components: ``a, b``."""
    posts = known.select("class", "n", F.posexplode("prefix").alias("pos", "gram"))
    # a count is the least to send for each n-gram; lists of equal sets alone lead to no pairs
    shared = posts.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("gram")
    lists = posts.join(shared, "gram", "left_semi").distinct().checkpoint()

    verifier = _Verifier(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), known, size,
                         percent)
    rest = lists.withColumn("component", F.col("class"))
    for step in range(CENTRES):
        centre = rest.groupBy("gram").agg(F.min(F.struct("pos", "class", "n", "component")).alias("c")) \
                     .select("gram", "c.*")
        verifier.add(_pairs(rest.alias("x").join(centre.alias("y"), "gram")
                                .where("x.component != y.component").where(_possible(percent))))
        label = components(verifier.links)
        rest = lists.join(label, lists["class"] == label["node"], "left") \
                    .select(lists["*"], F.coalesce("component", "class").alias("component"))
        rest = rest.join(rest.groupBy("gram").agg(F.min("component").alias("low"),
                                                  F.max("component").alias("high"))
                             .where("low < high"), "gram").checkpoint()
        everyone, rest = rest, rest.where("component != low")    # all but one component of a list
    verifier.add(_pairs(rest.alias("x").join(everyone.alias("y"), "gram")
                            .where("x.component != y.component").where(_possible(percent))))
    return verifier.links


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """Per document: ``key, n_shingles, component_id`` (the smallest id that links reach)."""
    known = profiles(docs, key, text, size, percent)
    label = components(similar_classes(docs, known, key, text, size, percent))
    known = known.drop("prefix", "ranges").join(label, known["class"] == label["node"], "left") \
                 .select("id", "n", F.coalesce("component", "class").alias("component"))
    least = known.where("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    return known.join(least, (known["component"] == least["component"]) & (known["n"] > 0), "left") \
                .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                        F.coalesce("least", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of every component."""
    extra = similar_documents(docs, key, text, size, percent) \
        .where(F.col("component_id") != F.col(key)).select(key).distinct()
    return docs.join(extra, key, "left_anti")


def document_ngram_links(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the stored documents: three-word runs that overlap by 90 %."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return similar_documents(docs, size=3, percent=90)
