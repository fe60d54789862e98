"""Token counts: how many tokens a SentencePiece model makes of each document.

The distinct words of a shard are put in a trie.  A forward pass over the
trie, level by level, finds for every prefix the last piece of its encoding
and the number of pieces, from the values of shorter prefixes.  Words that
begin alike share that work; the counts at the words' last characters are
looked up for every document.

Counts equal the number of ids the model itself returns.  Characters without
a piece count as the bytes of their UTF-8 form.  Null or empty texts have no
tokens.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.pieces import Pieces, distinct_segments, segments
from linkhoard.llm.words import batches_of

MODEL = "piece_bpe_32k.model"


def forward_counts(pieces: Pieces, characters: np.ndarray, start: np.ndarray,
                   size: np.ndarray) -> np.ndarray:
    """The number of pieces of each word ``characters[start:start + size]``."""
    reach = pieces.longest
    result, words = np.zeros(len(start), np.int64), np.arange(len(start))
    node = np.zeros(len(start), np.int64)            # of each word, within its level
    # for each trie node: walks through the pieces begun 1, 2, ... characters ago, and the
    # last piece and count of the prefix before each of these walks
    walks = np.full((1, reach), -1, np.int32)
    last, count = np.full((1, reach), -1, np.int32), np.zeros((1, reach), np.int64)
    last_here, count_here = np.array([-1]), np.array([0])
    for depth in range(int(size.max(initial=0))):
        character = characters[start[words] + depth]
        key, node = np.unique(node * (1 << 21) + character, return_inverse=True)
        parent, character = key >> 21, key & ((1 << 21) - 1)
        shift = lambda table, first: np.concatenate([first[parent, None], table[parent, :-1]], axis=1)
        last, count = shift(last, last_here), shift(count, count_here)
        walks = np.concatenate([np.zeros((len(key), 1), np.int32), walks[parent, :-1]], axis=1)
        walking = np.nonzero(walks >= 0)
        walks[walking] = pieces.step(walks[walking], character[walking[0]])
        found = np.where(walks >= 0, pieces.piece_at[walks], -1)
        row, begun = np.nonzero(found >= 0)
        before, piece = last[row, begun], found[row, begun]
        good = before < 0
        good[~good] = pieces.fit(before[~good], piece[~good])
        utf8_bytes = 1 + (character > 0x7F) + (character > 0x7FF) + (character > 0xFFFF)
        last_here = np.full(len(key), -1)            # nothing merges with bytes
        count_here = count[:, 0] + utf8_bytes
        last_here[row[good]] = piece[good]
        count_here[row[good]] = count[row[good], begun[good]] + 1
        ended = size[words] == depth + 1
        result[words[ended]] = count_here[node[ended]]
        words, node = words[~ended], node[~ended]
    return result


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, which replaces a column of that name."""
    docs = docs.drop("n_tokens")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())])
    model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(Pieces(model_file)))

    def count(batches):
        pieces = cloudpickle.loads(model.value)
        for batch in batches_of(batches, text, 16 << 20):
            column = batch.column(batch.schema.get_field_index(text))
            characters, starts, bounds = segments(column.to_pylist())
            one, which = distinct_segments(characters, starts)
            counts = forward_counts(pieces, characters, starts[one], np.diff(starts)[one])
            total = np.concatenate([[0], np.cumsum(counts[which])])[bounds]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(total))],
                                             names=schema.names)

    return docs.mapInArrow(count, schema)


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token count of every stored document; the model lies in ``TOKENIZER_DIR`` by default."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)) \
        .select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                "n_tokens")
