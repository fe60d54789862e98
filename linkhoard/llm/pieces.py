"""Vocabulary of a SentencePiece BPE model, prepared for array lookups.

A model merges neighbouring pieces, best score first.  Whether two pieces can
stand side by side in a finished encoding depends on these two alone: undoing
their merges from the last to the first must never bring up a merge across
their border that would have come earlier.  An encoding all of whose
neighbours fit is the one the model yields, so texts can be encoded from left
to right by keeping the one piece that fits at each place.
"""

from __future__ import annotations

import numpy as np
import sentencepiece

SPACE = "▁"                   # stands for a blank in pieces
CHARACTERS = 1 << 21               # beyond every code point
HASHED = 1 << 16                   # segments hashed at a time, which keeps temporary arrays small


class Pieces:
    """Pieces as arrays; ids are those of the model."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                   for i in range(size)]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in range(size) if not special[i]]
        self.longest = max(len(self.texts[i]) for i in plain)
        ids = {self.texts[i]: i for i in plain}
        # a piece merges in the order of its score; characters are there from the start
        rank = np.zeros(size, np.int64)
        rank[sorted((i for i in plain if len(self.texts[i]) > 1),
                    key=lambda i: (-model.get_score(i), i))] = np.arange(1, 1 + sum(
                        len(self.texts[i]) > 1 for i in plain))
        self.rank = rank
        joined, self.halves = {}, np.full((size, 2), -1, np.int64)
        for i in plain:
            text = self.texts[i]
            for k in range(1, len(text)):
                if text[:k] in ids and text[k:] in ids:
                    joined[ids[text[:k]] * size + ids[text[k:]]] = rank[i]
        self.size = size
        self._joined = np.array(sorted(joined), np.int64)
        self._joined_rank = np.array([joined[x] for x in self._joined.tolist()], np.int64)
        usable = [i for i in plain if self._split(i, ids, joined)]
        # a trie of the usable pieces: (node, character) -> next node
        steps, self.piece_at = {}, [-1]
        for i in usable:
            node = 0
            for character in self.texts[i]:
                key = node * CHARACTERS + ord(character)
                if key not in steps:
                    steps[key] = len(self.piece_at)
                    self.piece_at.append(-1)
                node = steps[key]
            self.piece_at[node] = i
        self.piece_at = np.array(self.piece_at, np.int32)
        self._steps = np.array(sorted(steps), np.int64)
        self._next = np.array([steps[x] for x in self._steps.tolist()], np.int32)
        self.usable = np.array(usable, np.int32)

    def _split(self, piece: int, ids: dict, joined: dict) -> bool:
        """Find the last merge of a piece; False if its own text is encoded otherwise."""
        parts = [ids.get(c) for c in self.texts[piece]]
        if None in parts:
            return False
        while len(parts) > 1:
            ranks = [joined.get(a * self.size + b, self.size + 1) for a, b in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] > self.rank[piece]:
                return False
            merged = ids[self.texts[parts[k]] + self.texts[parts[k + 1]]]
            if len(parts) == 2:
                self.halves[piece] = parts
            parts[k:k + 2] = [merged]
        return True

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of two pieces; beyond all ranks if there is none."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self._joined, key), len(self._joined) - 1)
        return np.where(self._joined[at] == key, self._joined_rank[at], self.size + 1)

    def step(self, node: np.ndarray, character: np.ndarray) -> np.ndarray:
        """The trie node after one more character; -1 if no piece goes on so."""
        key = node.astype(np.int64) * CHARACTERS + character
        at = np.minimum(np.searchsorted(self._steps, key), len(self._steps) - 1)
        return np.where((node >= 0) & (self._steps[at] == key), self._next[at], -1)

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the pieces can be neighbours in an encoding."""
        left, right = left.astype(np.int64), right.astype(np.int64)
        good, open_ = np.ones(len(left), bool), np.arange(len(left))
        # merges up to this rank have been undone; of equal ones the left comes first
        limit, from_left = np.full(len(left), self.size, np.int64), np.zeros(len(left), bool)
        while len(open_):
            a, b = left[open_], right[open_]
            across = self.joined(a, b)
            clash = (across < limit[open_]) | (across == limit[open_]) & ~from_left[open_]
            good[open_[clash]] = False
            open_, a, b = open_[~clash], a[~clash], b[~clash]
            ranks = self.rank[a], self.rank[b]
            open_, a, b, ra, rb = (x[np.maximum(*ranks) > 0] for x in (open_, a, b, *ranks))
            undo_left = ra > rb             # equal pieces: the right one was merged later
            left[open_] = np.where(undo_left, self.halves[a, 1], a)
            right[open_] = np.where(undo_left, b, self.halves[b, 0])
            limit[open_], from_left[open_] = np.maximum(ra, rb), undo_left
        return good


def segments(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the texts that are encoded independently.

    Returns the characters (blanks as ``SPACE``, one put before every text
    that is not empty), the start of each stretch (blanks, then other
    characters), and the bounds of each text's stretches.
    """
    full = [SPACE + x.replace(" ", SPACE) if x else "" for x in texts]
    size = np.array([len(x) for x in full], np.int64)
    characters = np.frombuffer("".join(full).encode("utf-32-le"), np.uint32)
    blank = characters == ord(SPACE)
    first = blank.copy()
    first[1:] &= ~blank[:-1]
    offsets = np.concatenate([[0], np.cumsum(size)])
    first[offsets[:-1][size > 0]] = True
    starts = np.flatnonzero(first)
    return characters, np.append(starts, len(characters)), np.searchsorted(starts, offsets)


def distinct_segments(characters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One segment of each spelling, and the spelling of each segment."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    size = np.diff(starts)
    hashes = np.zeros(len(size), np.uint64)
    for a in range(0, len(size), HASHED):
        edges, own = starts[a:a + HASHED + 1], size[a:a + HASHED]
        value = (characters[edges[0]:edges[-1]].astype(np.uint64) + np.uint64(1)) * factor
        value ^= value >> np.uint64(29)
        place = np.arange(len(value)) - np.repeat(edges[:-1] - edges[0], own)
        value *= (place.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)
        value ^= value >> np.uint64(32)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * factor)])
        hashes[a:a + HASHED] = np.diff(total[edges - edges[0]]) + own.astype(np.uint64)
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    return one, which
