"""How much the sources of a corpus differ in their words, within each language.

Equal texts of a language are collapsed first: one copy stays, with the number
of documents that each source has of it.  Every different text is split into
words once, and its words count as often as there are copies.

A word belongs to a language's vocabulary if enough documents hold it.  Each
source, and the language as a whole, gives every word of the vocabulary a
smoothed probability in whole billionths; the divergence of two of them is
the sum of ``(p - q)^2 / (p + q)``, rounded down word by word.  Words that a source lacks
all have the same probability there, so a pair of sources is compared only on
words that one of them has (:func:`pair_values`).

Null texts, languages and sources count as empty ones; every row is a document.
Sources without any word still take part.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkhoard.llm.words import batches_of, split_words, utf8
from linkhoard.runtime import new_work_dir

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
DOCUMENTS = 0                      # in place of a source: the number of documents
LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BLOCK = 1 << 22                    # counts handled at a time


def runs(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different ``keys``, in order, and the sum of each one's weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], *(np.add.reduceat(w[order], first) if len(keys) else w for w in weights)


def collapse_copies(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(texts, groups)``: each different text of a language with ``sources`` (number, copies),
    and the ``number`` of each source in its language."""
    spark = docs.sparkSession
    keyed = docs.withColumn("key", F.unhex(F.md5("text")))
    keyed.groupBy("lang", "source", "key").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    copies.select("lang", "source").distinct() \
          .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source"))) \
          .write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    sources = copies.join(groups, ["lang", "source"]).groupBy("lang", "key") \
                    .agg(F.collect_list(F.struct("number", "n")).alias("sources"))
    texts = keyed.groupBy("lang", "key").agg(F.any_value("text").alias("text"))
    return texts.join(sources, ["lang", "key"]).select("lang", "text", "sources"), groups


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang, term, numbers, counts``: how often sources use a term, in parts to be added up."""

    def count(batches):
        for batch in batches_of(batches, "text", 16 << 20):
            langs = batch.column(0).dictionary_encode()
            data, offsets = utf8(batch.column(1))
            data = LOWER[data]
            words = split_words(data, offsets, LETTERS)
            hashes, one, term = np.unique(words.hashes, return_index=True, return_inverse=True)
            width = len(hashes)
            if not width:
                continue
            pairs, uses = runs(words.documents() * width + term, np.ones(len(term), np.int64))
            doc, term = pairs // width, pairs % width
            start = np.searchsorted(doc, np.arange(len(batch) + 1))
            # one entry for each text and source, and one that counts the text's documents
            lists = batch.column(2)
            rows = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            members = lists.flatten()
            number, copies = (members.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            rows, number, copies, plain = (np.concatenate(x) for x in (
                (rows, rows), (number, np.zeros_like(number) + DOCUMENTS), (copies, copies),
                (np.zeros(len(rows), bool), np.ones(len(rows), bool))))
            lang = langs.indices.to_numpy().astype(np.int64)[rows]
            group, groups = np.unique(np.stack([lang, number]), axis=1, return_inverse=True)[::-1]
            group = group.reshape(-1)
            size = np.diff(start)[rows]
            stops = np.searchsorted(np.cumsum(size), np.arange(BLOCK, size.sum() + BLOCK, BLOCK), "right")
            at = 0
            for stop in [*np.maximum(stops, 1), len(rows)]:
                stop = max(int(stop), at)
                entry = np.repeat(np.arange(at, stop), size[at:stop])
                if len(entry):
                    inside = np.arange(len(entry)) - np.repeat(np.cumsum(size[at:stop]) - size[at:stop], size[at:stop])
                    place = start[rows[entry]] + inside
                    value = copies[entry] * np.where(plain[entry], 1, uses[place])
                    # by language and term, then source
                    key, value = runs((groups[0, group[entry]] * width + term[place]) * len(groups[0])
                                      + group[entry], value)
                    word, source = key // len(groups[0]), groups[1, key % len(groups[0])]
                    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                    bounds = pa.array(np.append(first, len(word)), pa.int32())
                    raw, found = data.tobytes(), one[word[first] % width]
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(pa.array(word[first] // width)),
                         pa.array([raw[a:z].decode() for a, z in zip(words.start[found].tolist(),
                                                                     words.end[found].tolist())], pa.string()),
                         pa.ListArray.from_arrays(bounds, pa.array(source, pa.int32())),
                         pa.ListArray.from_arrays(bounds, pa.array(value, pa.int64()))],
                        names=["lang", "term", "numbers", "counts"])
                at = stop

    return texts.mapInArrow(count, "lang string, term string, numbers array<int>, counts array<long>")


def vocabulary(parts: DataFrame, least: int) -> DataFrame:
    """``lang, term, number, n, total`` for terms in at least ``least`` documents.

    The row with the number ``DOCUMENTS`` counts documents; ``total`` is the language's count.
    """
    one = Window.partitionBy("lang", "term")
    return parts.repartition("lang", "term") \
        .select("lang", "term", F.explode(F.arrays_zip("numbers", "counts")).alias("e")) \
        .groupBy("lang", "term", F.col("e.numbers").alias("number")).agg(F.sum("e.counts").alias("n")) \
        .withColumn("documents", F.max(F.when(F.col("number") == DOCUMENTS, F.col("n"))).over(one)) \
        .withColumn("total", F.sum(F.when(F.col("number") != DOCUMENTS, F.col("n"))).over(one)) \
        .where(F.col("documents") >= least).drop("documents")


def probability(count: Column | str, total: Column | str, words: Column | str) -> Column:
    """Smoothed, in whole billionths, and one more so that it is never zero."""
    large = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    above = (large(count) + 2) * F.lit(1_000_000_000).cast("decimal(10,0)")
    below = large(total) + 2 * large(words)
    return 1 + F.call_function("div", above, below)


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def pair_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for all sources ``a < b`` of a language.

    ``groups`` has ``words`` (the size of the vocabulary) and ``none``, the
    probability of words that the source lacks.  If both lacked all words, the value would
    be ``words`` equal shares.  Each source's own words change that, whatever
    the other has, and words of both are corrected once more.
    """
    side = lambda name: groups.select("lang", F.col("number").alias(name), F.col("none").alias(f"none_{name}"),
                                      "words").alias(name)
    pairs = side("a").join(side("b").drop("words"), "lang").where("a < b")
    base = distance("none_a", "none_b")
    shares = counts.groupBy("lang", "number", "p").agg(F.count(F.lit(1)).alias("m"))
    either = [shares.withColumnRenamed("number", own).join(pairs, ["lang", own])
                    .groupBy("lang", "a", "b").agg(F.sum(F.col("m") * (distance("p", f"none_{other}") - base))
                                                   .alias("value"))
              for own, other in (("a", "b"), ("b", "a"))]
    left = counts.select("lang", "term", F.col("number").alias("a"), F.col("p").alias("p_a"), F.col("none").alias("none_a"))
    right = counts.select("lang", "term", F.col("number").alias("b"), F.col("p").alias("p_b"), F.col("none").alias("none_b"))
    both = left.join(right, ["lang", "term"]).where("a < b").groupBy("lang", "a", "b").agg(F.sum(
        distance("p_a", "p_b") - distance("p_a", "none_b") - distance("none_a", "p_b") + base).alias("value"))
    whole = pairs.select("lang", "a", "b", F.when(F.col("words") > 0, F.col("words") * base).otherwise(0).alias("value"))
    return whole.unionByName(both).unionByName(either[0]).unionByName(either[1]) \
                .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                    least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair``: the divergence from each other source of the language.  Part
    ``term``: the ``top`` words that set the source apart from its language.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "source-audit")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    texts, groups = collapse_copies(docs, folder)
    counts = kept(vocabulary(term_counts(texts), least), "counts")
    sizes = counts.groupBy("lang").agg(
        F.count_if(F.col("number") == DOCUMENTS).alias("words"),
        F.sum(F.when(F.col("number") != DOCUMENTS, F.col("n")).otherwise(0)).alias("all_uses"))
    counts = counts.where(F.col("number") != DOCUMENTS)
    uses = counts.groupBy("lang", "number").agg(F.sum("n").alias("uses"))
    groups = groups.join(sizes, "lang", "left").join(uses, ["lang", "number"], "left") \
                   .fillna(0, ["words", "all_uses", "uses"])
    groups = kept(groups.withColumn("none", F.when(F.col("words") > 0, probability(F.lit(0), "uses", "words"))
                                    .otherwise(1)), "sizes")
    counts = kept(counts.join(groups, ["lang", "number"]).select(
        "lang", "source", "number", "term", "none", probability("n", "uses", "words").alias("p"),
        probability("total", "all_uses", "words").alias("q")), "probabilities")

    values = kept(pair_values(counts, groups), "pairs")
    names = groups.select("lang", "number", "source")
    both = values.unionByName(values.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    pairs = both.join(names.withColumnRenamed("number", "a"), ["lang", "a"]) \
                .join(names.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"]) \
                .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = counts.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         distance("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def corpus_sources(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents' sources compared within their languages."""
    return compare_sources(spark.read.parquet(f"{root}/documents.parquet"))
