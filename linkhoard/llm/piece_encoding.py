"""SentencePiece encoding and decoding of whole tables of documents.

The distinct words of a shard are joined into one text and indexed by a suffix
array.  Binary search finds the range of suffixes that begin with each piece
of the vocabulary, so every occurrence of every piece becomes an edge of the
text.  Edges are sorted by the place where they end and relaxed in that order:
at each place the one piece stays that fits the encoding before it.

The ids are those the model itself returns.  Characters without a piece are
written as the bytes of their UTF-8 form.  Decoding restores every text except
that the character U+2581, which stands for a blank in pieces, becomes one.
Null or empty texts have no ids; no ids decode to an empty text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.pieces import SPACE, Pieces, distinct_segments, segments
from linkhoard.llm.words import batches_of

MODEL = "piece_bpe_32k.model"
INDEXED = 1 << 15                  # distinct words indexed at a time, which bounds memory


class PieceMatcher:
    """Finds all occurrences of all pieces in a text."""

    def __init__(self, pieces: Pieces):
        texts = [pieces.texts[i] for i in pieces.usable]
        self.pieces, self.size = pieces, np.array([len(x) for x in texts])
        codes = np.zeros((len(texts), pieces.longest), np.int64)
        for i, text in enumerate(texts):
            codes[i, :len(text)] = [ord(c) for c in text]
        self.alphabet = np.unique(codes[codes > 0])
        self.bits = int(len(self.alphabet) + 1).bit_length()
        codes = np.where(codes > 0, np.searchsorted(self.alphabet, codes) + 1, 0)
        self.low = self._keys(codes.T)
        self.high = self._keys(np.where(codes > 0, codes, len(self.alphabet) + 1).T)

    def _keys(self, columns) -> list[np.ndarray]:
        """Columns of characters packed into as few numbers as hold them, in order."""
        together, keys = 63 // self.bits, []
        for k, column in enumerate(columns):
            if k % together:
                keys[-1] <<= self.bits
                keys[-1] |= column
            else:
                keys.append(column.copy())
        return keys

    def edges(self, characters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, size and piece of each occurrence.

        ``left``: how many characters of its word each character has ahead,
        itself included.
        """
        place = np.minimum(np.searchsorted(self.alphabet, characters), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[place] == characters, place + 1, 0)
        codes = np.concatenate([codes, np.zeros(self.pieces.longest, np.int64)])
        keys = self._keys(np.where(k < left, codes[k:k + len(characters)], 0)
                          for k in range(self.pieces.longest))
        suffixes = np.lexsort(keys[::-1])
        keys = [key[suffixes] for key in keys]

        def bound(target, after):
            """The first suffix that is not below (``after``: that is above) each target."""
            low, high = np.zeros(len(self.size), np.int64), np.full(len(self.size), len(suffixes))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(suffixes) - 1)
                below, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
                for key, wanted in zip(keys, target):
                    below |= equal & (key[middle] < wanted)
                    equal &= key[middle] == wanted
                below = (below | equal & after) & (low < high)
                low, high = np.where(below, middle + 1, low), np.where(below, high, np.minimum(high, middle))
            return low

        first = bound(self.low, False)
        times = bound(self.high, True) - first
        row = np.arange(times.sum()) + np.repeat(first - (np.cumsum(times) - times), times)
        return suffixes[row], np.repeat(self.size, times), np.repeat(self.pieces.usable, times)


def encode_words(matcher: PieceMatcher, characters: np.ndarray, start: np.ndarray,
                 size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each word ``characters[start:start + size]``, and their bounds."""
    pieces = matcher.pieces
    ends = np.cumsum(size)
    begin = ends - size
    place = np.arange(int(size.sum())) - np.repeat(begin, size)
    text = characters[np.repeat(start, size) + place].astype(np.int64)
    source, length, piece = matcher.edges(text, np.repeat(size, size) - place)
    # state after each character of a word: its last piece (-1: none that could merge) and
    # where that piece begins; a word's first character has the state "nothing yet" ahead
    last, back = np.full(len(text), -1, np.int32), np.ones(len(text), np.int32)
    level = place[source] + length - 1
    order = np.argsort(level, kind="stable")
    source, length, piece = source[order], length[order], piece[order]
    steps = np.searchsorted(level[order], np.arange(int(size.max(initial=0)) + 1))
    for a, b in zip(steps[:-1], steps[1:]):
        at, own = source[a:b], piece[a:b]
        before = np.where(place[at] > 0, last[at - 1], -1)
        good = before < 0
        good[~good] = pieces.fit(before[~good], own[~good])
        at, own, long_ = at[good], own[good], length[a:b][good]
        last[at + long_ - 1], back[at + long_ - 1] = own, long_
    used, at = np.zeros(len(text), bool), ends[size > 0] - 1
    while len(at):                           # walk back from the words' ends
        used[at] = True
        at = at[place[at] >= back[at]] - back[at[place[at] >= back[at]]]
    at = np.flatnonzero(used)
    ids, width = last[at], np.ones(len(at), np.int64)
    raw = ids < 0
    point = text[at][raw]
    width[raw] = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
    bounds = np.concatenate([[0], np.cumsum(width)])
    result = np.repeat(ids, width)
    if raw.any():
        data = np.frombuffer(point.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        result[result < 0] = pieces.bytes[data]
    return result, np.append(bounds[np.searchsorted(at, begin)], bounds[-1])


def encode_in_blocks(matcher: PieceMatcher, characters: np.ndarray, start: np.ndarray,
                     size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``encode_words``, with one suffix array for each block of words."""
    ids, bounds, done = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
    for a in range(0, len(start), INDEXED):
        own, edges = encode_words(matcher, characters, start[a:a + INDEXED], size[a:a + INDEXED])
        ids.append(own)
        bounds.append(edges[1:] + done)
        done += len(own)
    return np.concatenate(ids), np.concatenate(bounds)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, which replaces a column of that name."""
    docs = docs.drop("piece_ids")
    schema = T.StructType([*docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))])
    model = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(PieceMatcher(Pieces(model_file))))

    def encode(batches):
        matcher = cloudpickle.loads(model.value)
        for batch in batches_of(batches, text, 4 << 20):
            column = batch.column(batch.schema.get_field_index(text))
            characters, starts, bounds = segments(column.to_pylist())
            one, which = distinct_segments(characters, starts)
            ids, edges = encode_in_blocks(matcher, characters, starts[one], np.diff(starts)[one])
            count = np.diff(edges)[which]
            ends = np.concatenate([[0], np.cumsum(count)])
            ids = ids[np.arange(ends[-1]) + np.repeat(edges[which] - ends[:-1], count)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()),
                                                          pa.array(ids, pa.int32()))],
                names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its piece ids; it replaces a column of that name."""
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    pieces = Pieces(model_file)
    parts = [x.replace(SPACE, " ").encode() for x in pieces.texts]
    for value, piece in enumerate(pieces.bytes):
        parts[piece] = bytes([value])
    spellings = encoded.sparkSession.sparkContext.broadcast(parts)

    def decode(batches):
        parts = spellings.value
        ends = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        data = np.frombuffer(b"".join(parts), np.uint8)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            for at in range(0, batch.num_rows, 500):
                rows = column.slice(at, 500)
                lists = np.concatenate([[0], np.cumsum(rows.value_lengths().fill_null(0).to_numpy(
                    zero_copy_only=False))]).astype(np.int64)
                own = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                size = ends[own + 1] - ends[own]
                out = np.concatenate([[0], np.cumsum(size)])
                text = data[np.arange(out[-1]) + np.repeat(ends[own] - out[:-1], size)].tobytes()
                edges = out[lists]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, 500).columns,
                     pa.array([text[a + 1:b].decode(errors="replace")     # without the blank in front
                               for a, b in zip(edges[:-1], edges[1:])], pa.string())],
                    names=schema.names)

    return encoded.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every stored document, and whether they decode to its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode_documents(encode_documents(docs, model_file), model_file).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), SPACE, " ")).alias("restored"))
