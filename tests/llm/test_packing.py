"""Packed sequences against the tokenizer's own ids."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkhoard.llm import packing
from tests.conftest import data_root


def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, packing.TOKENIZER) if folder else pytest.skip("TOKENIZER_DIR is not set")


def check(rows, texts):
    """Every id lies in one piece, sequences have no gaps; returns padding per token."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    whole = sorted((sum((ids for _, ids, _ in sorted(p)), []), p[0][2]) for p in pieces.values())
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END] for t in texts]
    assert whole == sorted((ids, len(ids)) for ids in want)
    padding = 0
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert 0 < end <= packing.LENGTH
        padding += packing.LENGTH - end if end & (end - 1) else 0
    return padding / max(1, sum(map(len, want)))


def test_odd_texts_are_packed_whole(spark):
    texts = [None, "", " ", "a  b \n c ", "it's é, 日本 x　y \t z", "<|endoftext|>", "word " * 30000, "x" * 3000,
             "same text", "same text"]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string, length int")
    check(packing.pack_documents(docs, tokenizer_file()).collect(), texts)
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_stored_documents_need_little_padding(spark):
    root = data_root("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    texts = [r.text for r in docs.select("text").collect()]
    assert check(packing.pack_documents(docs, tokenizer_file()).collect(), texts) < 0.005
    row = packing.document_sequences(spark, root, tokenizer_file()).where("start = 0").first()
    text = docs.where(docs.doc_id == row.doc_id).first().text
    ids = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids + [packing.END]
    assert row.ids_crc32 == zlib.crc32(np.array(ids[:row.length], "<u4").tobytes())


def test_patterns_use_every_piece_once():
    rng = np.random.default_rng(1)
    for sizes in (np.arange(304, 900, 16), np.arange(1, 2048, 7), np.array([1500]), np.zeros(0, int)):
        demand = rng.integers(1, 3000, len(sizes))
        patterns = packing.choose_patterns(sizes, demand)
        assert all(p @ sizes <= packing.LENGTH for p, _ in patterns)
        assert (sum((p * times for p, times in patterns), np.zeros(len(sizes), int)) == demand).all()
    # three lengths that only fill sequences in one way
    patterns = packing.choose_patterns(np.array([448, 700, 900]), np.array([1000, 1000, 1000]))
    assert sum(times for _, times in patterns) == 1000
