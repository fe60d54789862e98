"""Benchmark decontamination: find and cut passages of evaluation items.

A *window* is ``window`` consecutive words of an item (an item of fewer words,
but not none, is one window).  A document word is hit when it lies in any
occurrence of a window.  Words are runs of letters, digits and characters
beyond ASCII; A-Z equal a-z.

Each task indexes its documents shard by shard: the words of a shard become
the symbols of an FM-index, every window is looked up by backward search
through wavelet-tree ranks, occurrences are located from sampled suffix
positions, and overlapping ones merge into spans.  Words that no item holds
break the indexed text, and stretches shorter than the shortest window are
left out: no window can occur there.

Documents never move between executors.  The items do; they are handled in
blocks of ``BLOCK_CHARS`` characters, one index and search per shard and block,
so no task holds more than one block at a time.

Null or empty texts have no words.  Repeated rows and ids are judged row by
row.  Windows of items without an id hit words but add no item.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.words import ALPHANUMERIC, batches_of, split_words, utf8

WINDOW = 10
BLOCK_CHARS = 32_000_000
SAMPLE = 8                 # every so many text positions keep their place in the suffix order


class PhraseIndex:
    """FM-index over symbols 1, 2, ...; 0 is a break that no phrase can cross."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        breaks = text == 0
        rank = np.where(breaks, np.cumsum(breaks) - 1, text + np.count_nonzero(breaks))
        step = 1
        while True:                # order suffixes by 1, 2, 4, ... symbols
            follow = np.zeros(n, np.int64)
            follow[:-step] = rank[step:] + 1
            key = rank * (n + int(text.max(initial=0)) + 2) + follow
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            if rank[order[-1]] == n - 1:
                break
            step *= 2
        self.sampled = np.where((order % SAMPLE == 0) | (text[order - 1] == 0), order, -1)
        sequence = text[order - 1]           # the symbol before each suffix
        self.levels = []                     # one bit of the symbols each, highest first
        for bit in reversed(range(int(text.max(initial=0)).bit_length())):
            ones = (sequence >> bit) & 1
            self.levels.append((bit, n - int(ones.sum()),
                                np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before the suffixes ahead of ``row``."""
        start = np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            up = (symbol >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            row = np.where(up, zeros + ones[row], row - ones[row])
        return row - start

    def before(self, row: np.ndarray) -> np.ndarray:
        """The symbol before the suffix at ``row``."""
        symbol = np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            up = ones[row + 1] > ones[row]
            symbol |= up.astype(symbol.dtype) << bit
            row = np.where(up, zeros + ones[row], row - ones[row])
        return symbol

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each phrase (one phrase per line)."""
        low = self.first[phrases[:, -1]]
        high = self.first[phrases[:, -1] + 1]
        for symbols in phrases[:, -2::-1].T:
            low = self.first[symbols] + self.rank(symbols, low)
            high = self.first[symbols] + self.rank(symbols, high)
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest sampled one."""
        position, steps = np.full(len(row), -1), np.zeros(len(row), np.int64)
        open_ = np.arange(len(row))
        while len(open_):
            known = self.sampled[row[open_]]
            position[open_] = known + steps[open_]
            open_ = open_[known < 0]
            symbol = self.before(row[open_])
            row[open_] = self.first[symbol] + self.rank(symbol, row[open_])
            steps[open_] += 1
        return position


class Windows:
    """The distinct windows of a block of items, grouped by length."""

    def __init__(self, ids: list, texts: list, window: int):
        words = split_words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        self.by_length, self.ids = {}, np.array([None if i is None else str(i) for i in ids], object)
        groups: dict[int, list] = {}
        for item, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            size = min(window, b - a)
            if size:
                runs = np.lib.stride_tricks.sliding_window_view(symbols[a:b] + 1, size)
                groups.setdefault(size, []).append((runs, np.full(len(runs), item)))
        for size, found in groups.items():
            runs, of = (np.concatenate(x) for x in zip(*found))
            distinct, which = np.unique(runs, axis=0, return_inverse=True)
            order = np.argsort(which, kind="stable")
            self.by_length[size] = (distinct, of[order],
                                    np.searchsorted(which[order], np.arange(len(distinct) + 1)))

    def find(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word positions and lengths of all occurrences; documents and items that share one."""
        none = np.zeros(0, np.int64)
        place = np.searchsorted(self.vocabulary, words.hashes)
        place[place == len(self.vocabulary)] = 0
        known = self.vocabulary[place] == words.hashes if len(self.vocabulary) else place < 0
        edge = np.zeros(len(known) + 1, bool)
        edge[words.bounds] = True
        edge[:-1] |= ~known
        edge[1:] |= ~known
        edge = np.flatnonzero(edge)
        keep = (np.diff(edge) >= min(self.by_length, default=1)) & known[edge[:-1]]
        start, size = edge[:-1][keep], np.diff(edge)[keep]
        if not len(start):
            return none, none, none, none
        run = np.repeat(np.arange(len(start)), size)
        offset = np.concatenate([[0], np.cumsum(size + 1)])
        at = np.arange(len(run)) + run       # a break after each stretch
        text, source = np.zeros(offset[-1], np.int64), np.zeros(offset[-1], np.int64)
        source[at] = start[run] + np.arange(len(run)) - (offset[:-1] - np.arange(len(start)))[run]
        used, dense = np.unique(place[source[at]], return_inverse=True)
        text[at] = dense + 1
        index, local = PhraseIndex(text), np.zeros(len(self.vocabulary) + 1, np.int64)
        local[used + 1] = np.arange(len(used)) + 1
        documents, found = words.documents(), []
        for length, (phrases, items, bounds) in self.by_length.items():
            phrases = local[phrases]
            here = np.flatnonzero((phrases > 0).all(axis=1))
            low, high = index.search(phrases[here]) if len(here) else (none, none)
            times = high - low
            rows = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
            position, phrase = source[index.locate(rows)], np.repeat(here, times)
            pairs = np.unique(np.stack([documents[position], phrase]), axis=1)
            many = bounds[pairs[1] + 1] - bounds[pairs[1]]
            item = items[np.arange(many.sum())
                         + np.repeat(bounds[pairs[1]] - (np.cumsum(many) - many), many)]
            found.append((position, np.full(len(position), length), np.repeat(pairs[0], many), item))
        return tuple(np.concatenate(x) for x in zip(*found))


def _spans(batch: pa.RecordBatch, text: str, blocks: list):
    """Per document of a shard: words, hit words, items, and merged spans in bytes."""
    data, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
    words = split_words(data, offsets, ALPHANUMERIC)
    change, items = np.zeros(len(words.hashes) + 1, np.int64), {}
    for block in blocks:
        windows = pickle.loads(block.value)
        position, length, document, item = windows.find(words)
        np.add.at(change, position, 1)
        np.add.at(change, position + length, -1)
        for d, i in set(zip(document.tolist(), windows.ids[item])):
            if i is not None:
                items.setdefault(d, set()).add(i)
    hit = np.concatenate([np.cumsum(change[:-1]) > 0, [False]])
    hits = np.concatenate([[0], np.cumsum(hit)])[words.bounds]
    first = np.zeros(len(hit), bool)
    first[words.bounds] = True               # a span never crosses documents
    begins = np.flatnonzero(hit & (first | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit[:-1] & (first[1:] | ~hit[1:]))
    spans: dict[int, list] = {}
    for d, a, b in zip(words.documents()[begins].tolist(), words.start[begins].tolist(),
                       words.end[ends].tolist()):
        spans.setdefault(d, []).append((a, b))
    return data, offsets, np.diff(words.bounds), np.diff(hits), items, spans


def item_blocks(benchmark: DataFrame, item_id: str, item_text: str, window: int) -> list:
    """The items as broadcast blocks of at most about ``BLOCK_CHARS`` characters each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")) \
                     .where(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    count = total // BLOCK_CHARS + 1
    blocks = []
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).collect()
        windows = Windows([r[0] for r in rows], [r[1] for r in rows], window)
        blocks.append(spark.sparkContext.broadcast(cloudpickle.dumps(windows)))
    return blocks


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """One row per document: ``key, n_words, n_hit, items, spans``.

    ``items`` holds the ids of the items found, as sorted strings; ``spans``
    the merged stretches of hit words as (start, end) in characters.
    """
    blocks = item_blocks(benchmark, item_id, item_text, window)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([docs.schema[key], T.StructField("n_words", T.LongType()),
                           T.StructField("n_hit", T.LongType()),
                           T.StructField("items", T.ArrayType(T.StringType())),
                           T.StructField("spans", T.ArrayType(span))])
    arrow_span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for batch in batches_of(batches, "text"):
            data, offsets, n_words, n_hit, items, spans = _spans(batch, "text", blocks)
            places = []
            for d in range(batch.num_rows):
                at, done, own = offsets[d], 0, []
                for a, b in spans.get(d, ()):
                    a, b = (len(bytes(data[at:x]).decode()) + done for x in (a, b))
                    own.append({"start": a, "end": b})
                places.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array([sorted(items.get(d, ())) for d in range(batch.num_rows)],
                          pa.list_(pa.string())),
                 pa.array(places, pa.list_(arrow_span))], names=schema.names)

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(scan, schema)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """``docs`` with every found passage replaced by a line break; other columns stay."""
    blocks = item_blocks(benchmark, item_id, item_text, window)

    def cut(batches):
        for batch in batches_of(batches, text):
            data, offsets, _, _, _, spans = _spans(batch, text, blocks)
            at = batch.schema.get_field_index(text)
            texts = batch.column(at).to_pylist() if spans else []
            for d, own in spans.items():
                edges = [offsets[d], *(x for span in own for x in span), offsets[d + 1]]
                texts[d] = "\n".join(bytes(data[a:b]).decode()
                                     for a, b in zip(edges[::2], edges[1::2]))
            columns = list(batch.columns)
            if spans:
                columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(cut, docs.schema)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of every stored document with the benchmark items."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
