"""Packing: token sequences of one length, filled with documents and almost no padding.

Documents become token ids and are cut into pieces: whole sequences first,
then the rest.  A long rest gives up its last few tokens, so that the rests of
all documents have few different lengths.  How many pieces have each length is
a cutting-stock problem, solved by column generation: a linear program chooses
how often each pattern (lengths that fill a sequence together) is used, and a
knapsack over the lengths' prices finds patterns worth adding.  Its size
depends on the sequence length, not on the number of documents.

Pieces are numbered within their length, and the number says which sequence
and place is theirs.  A sequence is padded to the full length, unless its own
length is a power of two.

Null texts count as empty; an empty document is its end token.  Every row is a
document of its own, also if rows share an id or have none.  Special tokens
spelt out in a text are ordinary text.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.words import BASE, batches_of, mix, utf8
from linkhoard.runtime import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
END = 1                    # id after each document
LENGTH = 2048              # tokens of a sequence
SHORT = 256                # rests up to this length stay whole
GRID = 16                  # longer ones are cut at a multiple of this


# --- token ids ---------------------------------------------------------------

_BYTE = np.arange(256)
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = (_BYTE > 32) & (_BYTE < 127) & ~_ALNUM
# Bytes that cannot begin a blank: the others are blanks of ASCII and first bytes of other blanks.
_SOLID = (_BYTE > 32) & ~np.isin(_BYTE, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


def segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: the start of every segment.

    Byte-level tokenizers never join a space before a word, or a mark after a
    letter or digit, with what stands before it.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 32) & _SOLID[data[1:]]
    cut[1:-1] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def segment_hashes(data: np.ndarray, start: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """A 64-bit hash of each segment's bytes."""
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    ends, found = np.append(start[1:], len(data)), []
    for at in range(0, len(start), block):
        first, last = start[at:at + block], ends[at:at + block]
        part = data[first[0]:last[-1]]
        place = np.arange(len(part)) - np.repeat(first - first[0], last - first)
        steps = np.full(int(place.max()) + 1, BASE, np.uint64)
        power = np.cumprod(steps, dtype=np.uint64)
        found.append(mix(np.add.reduceat(letters[part] * power[place], first - first[0])))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every row, joined."""
    ends = np.cumsum(size)
    return values[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def token_ids(tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``END``, and the bounds of each text's ids.

    Each different segment of the texts is encoded once.
    """
    data, offsets = utf8(texts)
    start = segments(data, offsets[:-1]) if len(data) else np.zeros(0, np.int64)
    _, one, which = np.unique(segment_hashes(data, start), return_index=True, return_inverse=True)
    raw, ends = data.tobytes(), np.append(start[1:], len(data))
    encoded = [e.ids for e in tokenizer.encode_batch_fast(
        [raw[a:z].decode() for a, z in zip(start[one].tolist(), ends[one].tolist())],
        add_special_tokens=False)]
    size = np.array([len(x) for x in encoded] + [1])
    values = np.concatenate([np.array(x, np.uint32) for x in encoded] + [np.uint32([END])])
    places = np.searchsorted(start, offsets[1:])         # a document ends before these segments
    which = np.insert(which, places, len(encoded))
    counts = np.concatenate([[0], np.cumsum(size[which])])
    bounds = np.concatenate([[0], counts[places + np.arange(1, len(places) + 1)]])
    return gather(values, (np.cumsum(size) - size)[which], size[which]), bounds


# --- patterns ----------------------------------------------------------------

def cut_points(total: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of documents with ``total`` tokens: document, start and length of each."""
    rest = total % length
    tail = np.where(rest > SHORT, rest % GRID, 0)
    doc = np.repeat(np.arange(len(total)), total // length)
    start = (np.arange(len(doc)) - np.searchsorted(doc, doc)) * length
    pieces = [(doc, start, np.full(len(doc), length))]
    pieces += [(np.flatnonzero(size), (total - after - size)[size > 0], size[size > 0])
               for size, after in ((rest - tail, tail), (tail, 0 * tail))]
    doc, start, size = map(np.concatenate, zip(*pieces))
    order = np.lexsort((start, doc))
    return doc[order], start[order], size[order]


def best_fillings(sizes: np.ndarray, price: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every total up to ``length``: the dearest set of pieces, and its last piece."""
    best, last = np.full(length + 1, -np.inf), np.zeros(length + 1, int)
    best[0] = 0
    usable = np.searchsorted(sizes, np.arange(length + 1), "right")
    for total in range(1, length + 1):
        if usable[total]:
            value = best[total - sizes[:usable[total]]] + price[:usable[total]]
            last[total] = value.argmax()
            best[total] = value[last[total]]
    return best, last


def choose_patterns(sizes: np.ndarray, demand: np.ndarray, length: int = LENGTH
                    ) -> list[tuple[np.ndarray, int]]:
    """``(pieces of each size, times used)`` so that all pieces are used exactly once.

    ``sizes`` rise.  The cost of a sequence is its length with padding.
    """
    n, totals = len(sizes), np.arange(length + 1)
    cost = np.where(totals & (totals - 1) == 0, totals, length).astype(float)
    single, tokens = np.eye(n, dtype=int), float(sizes @ demand)
    wanted = demand + np.arange(1, n + 1) * (0.1 / (n + 1) ** 2)      # no ties between pivots
    basis, used, order = first_patterns(sizes, wanted, length)
    inverse, price_of = np.eye(n), cost[basis @ sizes]
    for i in order[::-1]:                # no pattern holds a size used up before it
        replace_column(inverse, i, times_vector(inverse, basis[i]))
    improving = n > 0
    while improving and price_of @ used - tokens > length:            # more than one sequence to gain
        best, last = best_fillings(sizes, times_vector(inverse.T, price_of), length)
        # the best filling of every total that needs no padding, and the best one with each size
        starts = [(np.zeros(n, int), int(t)) for t in totals[1:] if cost[t] == t and best[t] > -np.inf]
        fullest = int(best.argmax())
        starts.append((np.zeros(n, int), fullest))
        starts += [(single[i], int(length - sizes[i])) for i in range(n) if best[length - sizes[i]] > -np.inf]
        improving = False
        for pattern, left in starts:
            pattern = pattern.copy()
            while left:
                pattern[last[left]] += 1
                left -= sizes[last[left]]
            column = times_vector(inverse, pattern)
            if (price_of * column).sum() - cost[pattern @ sizes] <= 1e-7 * length:
                continue
            ratio = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
            out = int(ratio.argmin())
            improving = True
            used = np.maximum(used - ratio[out] * column, 0)
            used[out] = ratio[out]
            replace_column(inverse, out, column)
            basis[out], price_of[out] = pattern, cost[pattern @ sizes]
    times = np.floor(used + 1e-6).astype(int)
    while (over := times @ basis > demand).any():                     # rounding errors only
        times[np.flatnonzero((basis[:, over] > 0).any(axis=1) & (times > 0))[0]] -= 1
    chosen = [(basis[j], int(times[j])) for j in np.flatnonzero(times)]
    return chosen + [(p, 1) for p in fill_rest(sizes, demand - times @ basis, length)]


def times_vector(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Their product, in this thread: threads of the BLAS library can stall beside Spark's."""
    return np.einsum("ij,j->i", matrix, vector)


def replace_column(inverse: np.ndarray, i: int, column: np.ndarray) -> None:
    """Update an inverse matrix as ``column``, times that inverse, replaces column ``i``."""
    pivot = inverse[i] / column[i]
    inverse -= np.outer(column, pivot)
    inverse[i] = pivot


def first_patterns(sizes: np.ndarray, wanted: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """A first solution: fill up with the largest pieces left, until one size is used up; repeat.

    Gives a pattern and its times for each size, and the order in which sizes are used up.
    """
    order = []
    basis, used, left = np.zeros((len(sizes), len(sizes)), int), np.zeros(len(sizes)), wanted.copy()
    for _ in sizes:
        pattern = fullest_filling(sizes, np.where(left > 0, length, 0), length)
        ratio = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        out = int(ratio.argmin())
        basis[out], used[out] = pattern, ratio[out]
        left = np.maximum(left - ratio[out] * pattern, 0)
        left[out] = 0
        order.append(out)
    return basis, used, order


def fullest_filling(sizes: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Pieces for one sequence, the largest first."""
    pattern, room = np.zeros(len(sizes), int), length
    for i in np.flatnonzero(left)[::-1]:
        pattern[i] = min(left[i], room // sizes[i])
        room -= pattern[i] * sizes[i]
    return pattern


def fill_rest(sizes: np.ndarray, left: np.ndarray, length: int) -> list[np.ndarray]:
    """Patterns for the pieces that rounding leaves: each takes the fullest filling there is."""
    left, patterns = left.copy(), []
    while left.any():
        pattern = fullest_filling(sizes, left, length)
        left -= pattern
        patterns.append(pattern)
    return patterns


class Places:
    """The sequence and offset of the ``k``-th piece of each length."""

    def __init__(self, histogram: dict[int, int], length: int = LENGTH):
        sizes = np.array(sorted(s for s in histogram if s < length), int)
        patterns = choose_patterns(sizes, np.array([histogram[s] for s in sizes.tolist()], int), length)
        blocks, sequence = {length: [(0, 1, 0, 0)]}, histogram.get(length, 0)
        given = Counter()
        for pattern, times in patterns:
            offset = 0
            for i in np.flatnonzero(pattern):
                size, copies = int(sizes[i]), int(pattern[i])
                blocks.setdefault(size, []).append((given[size], copies, sequence, offset))
                given[size] += copies * times
                offset += copies * size
            sequence += times
        self.blocks = {size: np.array(b, np.int64).T for size, b in blocks.items()}
        self.sequences = sequence

    def find(self, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        order = np.argsort(size, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(size) else ():
            first, copies, start, at = self.blocks[int(size[rows[0]])]
            block = np.searchsorted(first, number[rows], "right") - 1
            k = number[rows] - first[block]
            sequence[rows] = start[block] + k // copies[block]
            offset[rows] = at[block] + k % copies[block] * size[rows]
        return sequence, offset


# --- the operator ------------------------------------------------------------

def _pieces(docs: DataFrame, tokenizer_file: str, key: str, text: str, length: int) -> DataFrame:
    """Pieces with their ids; ``number`` counts pieces of one length within a ``part``."""
    fields = [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "part", "number")]
    schema = T.StructType([T.StructField("doc", docs.schema[key].dataType), *fields,
                           T.StructField("ids", T.BinaryType())])
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.encode_special_tokens = True
        part, met = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches_of(batches, "text", 16 << 20):
            ids, bounds = token_ids(tokenizer, batch.column(1))
            total = np.diff(bounds)
            doc, start, size = cut_points(total, length)
            order = np.argsort(size, kind="stable")
            number = np.empty(len(size), np.int64)
            number[order] = np.arange(len(size)) - np.searchsorted(size[order], size[order])
            number += met[size]
            met += np.bincount(size, minlength=length + 1)
            # pieces lie in reading order, so their ends are those of the binary values
            ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64) * 4])
            values = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, (start, size, total[doc])),
                 pa.array(np.full(len(size), part)), pa.array(number), values.cast(pa.binary())],
                names=schema.names)

    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """One row per piece: ``doc`` (its ``key``), ``start``, ``length``, ``doc_tokens``, ``ids``,
    ``sequence_id`` and ``offset``.

    ``ids`` are little-endian unsigned 32-bit numbers.  The other columns of ``docs`` are not kept.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    _pieces(docs, tokenizer_file, key, text, length).write.option("compression", "zstd") \
        .parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(Places(histogram, length))      # no larger with more documents
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")) \
          .write.parquet(f"{folder}/before")
    numbered = pieces.join(spark.read.parquet(f"{folder}/before"), ["part", "length"]) \
                     .select("doc", "start", "length", "doc_tokens", "ids",
                             (F.col("number") + F.col("before")).alias("number"))
    schema = T.StructType([*numbered.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches):
        for batch in batches:
            found = places.value.find(batch.column(2).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)],
                                             names=schema.names)

    return numbered.mapInArrow(place, schema)


def document_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """All stored documents packed; the tokenizer lies in ``TOKENIZER_DIR`` by default."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    packed = pack_documents(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packed.select(F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
