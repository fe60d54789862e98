"""License scan: find license notices quoted in documents.

Notices are found by their runs of five words (``SHINGLE``).  A document is
covered by overlapping windows, one series for each size of notice, so that
every whole notice lies inside a window at most 2.5 times its size.  A window
and a notice are compared by MinHash bands of one value each; ``band_count``
gives the number that finds a notice of which ``CONTAINED`` is there with a
probability of ``CERTAINTY``.  Notices met this way count if at least
``CONTAINED`` of their own word runs do occur around the window.  Where licenses
share a notice, the words at its place decide the name (``license_notices``).

Words are runs of letters, digits and characters beyond ASCII; A-Z equal a-z.
Null or empty texts, and texts of fewer than five words, hold no notice.
Templates of fewer than five words, or null ones, are never found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkhoard.llm.license_notices import NOTICES, name_license, reach
from linkhoard.llm.words import ALPHANUMERIC, batches_of, split_words, utf8

SHINGLE = 5
CONTAINED = 0.8
CERTAINTY = 0.999


def band_count(similarity: float, certainty: float = CERTAINTY) -> int:
    """Bands of one MinHash value that meet at this Jaccard similarity with this probability."""
    return math.ceil(math.log(1 - certainty) / math.log(1 - similarity)) if similarity < 1 else 1


BANDS = band_count(CONTAINED / 2.5 / (1 + (1 - CONTAINED) / 2.5))


def word_runs(column: pa.Array) -> tuple:
    """Words of the texts, hashes of their runs of five, and the bounds of each text's runs."""
    data, offsets = utf8(column)
    words = split_words(data, offsets, ALPHANUMERIC)
    runs = np.maximum(np.diff(words.bounds) - SHINGLE + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    value = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        value = (value ^ words.hashes[first + k]) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
    return data, offsets, words, value, bounds, first


class Templates:
    """Notices by size class, with the MinHash values that their windows should meet."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        _, _, _, runs, bounds, _ = word_runs(pa.array([text for _, text in notices], pa.string()))
        self.runs, self.ranks = zip(*(np.unique(runs[a:b], return_index=True)
                                      for a, b in zip(bounds[:-1], bounds[1:]))) if notices else ((), ())
        seeds = np.random.default_rng(11).integers(1, 1 << 62, BANDS).astype(np.uint64)
        self.factors = seeds * np.uint64(2) + np.uint64(1)
        self.classes: dict[int, list[int]] = {}
        for i, own in enumerate(self.runs):
            if len(own):
                self.classes.setdefault(1 << (len(own) - 1).bit_length(), []).append(i)

    def near(self, runs: np.ndarray):
        """Template and first word run of each window that shares a band value with it."""
        met: set[tuple[int, int, int]] = set()
        for band, factor in enumerate(self.factors):
            hashed = runs * factor
            for size, members in self.classes.items():
                if size == 1 and band:             # the first band meets every equal run
                    continue
                step = max(1, size // 4)
                low = np.minimum.reduceat(hashed, np.arange(0, len(runs), step))
                wide = -(-5 * size // 4 // step) if size > 1 else 1
                window = low.copy()
                for k in range(1, wide):
                    np.minimum(window[:-k], low[k:], out=window[:-k])
                wanted = np.array([(self.runs[i] * factor).min() for i in members])
                order = np.argsort(wanted)
                known = np.zeros(1 << 16, bool)              # cheap test of the leading bits
                known[(wanted >> np.uint64(48)).astype(np.int64)] = True
                maybe = np.flatnonzero(known[(window >> np.uint64(48)).astype(np.int64)])
                for k in order:
                    met.update((members[k], int(at) * step, wide * step)
                               for at in maybe[window[maybe] == wanted[k]])
        return sorted(met)

    def copies(self, i: int, runs: np.ndarray) -> list[tuple[float, int, int, int]]:
        """Copies of a notice among these word runs.

        Given are the containment, the first and last run, and how many of the
        notice's runs are missing before the first.  A copy ends where the
        notice starts over; if no copy is whole enough then, as in a notice
        with its parts swapped, all count as one.
        """
        own = self.runs[i]
        places = np.flatnonzero(np.isin(runs, own))
        rank = self.ranks[i][np.searchsorted(own, runs[places])]
        for cuts in (np.flatnonzero(np.diff(rank) <= 0) + 1, []):
            found = [(len(np.unique(runs[places[part]])) / len(own), int(places[part[0]]),
                      int(places[part[-1]]), int(rank[part[0]]))
                     for part in np.split(np.arange(len(places)), cuts) if len(part)]
            if whole := [x for x in found if x[0] >= CONTAINED]:
                return whole
        return []


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key`` and ``notices``, an array of (license, start, end, containment).

    ``start`` and ``end`` are in characters and take in the words that decide
    the license's name.  Each license is given once, at its best match, the
    first of equal ones.  ``notices`` are pairs of a license, or a family of
    ``license_notices.FAMILIES``, and its text.
    """
    match = T.StructType([T.StructField("license", T.StringType()), T.StructField("start", T.LongType()),
                          T.StructField("end", T.LongType()),
                          T.StructField("containment", T.DoubleType())])
    schema = T.StructType([docs.schema[key], T.StructField("notices", T.ArrayType(match))])
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("containment", pa.float64())]))
    notices = NOTICES if notices is None else notices

    def scan(batches):
        templates = Templates(notices)
        for batch in batches_of(batches, "text", 4 << 20):
            data, offsets, words, runs, bounds, first = word_runs(batch.column(1))
            best: dict[tuple[int, str], tuple] = {}
            for i, at, wide in templates.near(runs) if len(runs) else ():
                own = templates.runs[i]
                for d in {int(np.searchsorted(bounds, x, "right")) - 1      # windows may span texts
                          for x in (at, min(at + wide, len(runs)) - 1)}:
                    a = max(int(bounds[d]), at - len(own))
                    b = min(int(bounds[d + 1]), at + wide + len(own))
                    for share, low, high, missing in templates.copies(i, runs[a:b]):
                        start, end = int(first[a + low]), int(first[a + high]) + SHINGLE
                        lead = max(int(words.bounds[d]), start - missing)
                        last = min(int(words.bounds[d + 1]), end + reach(templates.names[i]))
                        name, told = name_license(templates.names[i], [
                            bytes(data[words.start[w]:words.end[w]]).decode().lower()
                            for w in range(lead, last)])
                        if name:
                            found = (-share, start, max(end, lead + told))
                            best[d, name] = min(best.get((d, name), found), found)
            rows: list[list] = [[] for _ in range(batch.num_rows)]
            for (d, name), (share, a, b) in sorted(best.items()):
                start, end = (len(bytes(data[offsets[d]:x]).decode())
                              for x in (words.start[a], words.end[b - 1]))
                rows[d].append({"license": name, "start": start, "end": end, "containment": -share})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=schema.names)

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every stored document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
