"""Byte-pair merging of many words at once in numpy, shared by the tokenizers of this package."""

from __future__ import annotations

import numpy as np

_NONE = np.iinfo(np.int64).max
CACHED_WORDS = 100_000
CACHED_LENGTH = 64
CHUNK = 8_000  # words merged at once, so that the arrays stay in the processor's cache


class MergeTable:
    """Pairs of neighbouring symbols that may merge: their rank (lower merges first) and the result."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self._bits = max(4, int(len(keys) * 4).bit_length())
        slots = 1 << self._bits
        self._keys = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
        self._rank = np.full(slots, _NONE, np.int64)
        self._merged = np.zeros(slots, np.int64)
        # A merged symbol that could merge on before its equals elsewhere in the word have formed.
        soonest = np.full(int(max(left.max(initial=0), right.max(initial=0), merged.max(initial=0))) + 1, _NONE)
        np.minimum.at(soonest, left, rank)
        np.minimum.at(soonest, right, rank)
        self._eager = np.zeros(slots, bool)
        todo = np.arange(len(keys))
        slot = self._slot(keys)
        while len(todo):
            free = self._keys[slot] == np.iinfo(np.uint64).max
            _, first = np.unique(slot, return_index=True)
            placed = np.zeros(len(todo), bool)
            placed[first] = True
            placed &= free
            at, which = slot[placed], todo[placed]
            self._keys[at], self._rank[at], self._merged[at] = keys[which], rank[which], merged[which]
            self._eager[at] = soonest[merged[which]] <= rank[which]
            todo, slot = todo[~placed], (slot[~placed] + 1) & (slots - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The table slot of each pair; a slot of rank ``_NONE`` where the pair can't merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slot(keys)
        wrong = np.flatnonzero((self._keys[slot] != keys) & (self._rank[slot] != _NONE))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & ((1 << self._bits) - 1)
            at = slot[wrong]
            wrong = wrong[(self._keys[at] != keys[wrong]) & (self._rank[at] != _NONE)]
        return slot

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word's symbols until no pair remains.

        ``symbols`` holds the words one after another, ``lengths`` their symbol counts (all
        over zero). Each round takes every word's pair of lowest rank and merges its
        occurrences from the left; finished words leave the arrays. Returns the same layout.
        """
        sym = symbols.astype(np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths)
        slot = np.zeros(len(sym), np.int64)
        rank = np.full(len(sym), _NONE)
        inner = np.flatnonzero(word[:-1] == word[1:])
        slot[inner] = self.find(sym[inner], sym[inner + 1])
        rank[inner] = self._rank[slot[inner]]
        done_words, done_symbols = [], []
        while len(sym):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[starts, len(sym)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), counts)
            active = lowest != _NONE
            if not active.all():
                done_words.append(word[~active])
                done_symbols.append(sym[~active])
                sym, word, slot, rank, lowest = (x[active] for x in (sym, word, slot, rank, lowest))
                if not len(sym):
                    break
            at = np.flatnonzero(rank == lowest)
            fresh = np.r_[True, np.diff(at) != 1]  # overlapping pairs: every second one, from the left
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            chosen = (np.arange(len(at)) - run) % 2 == 0
            eager = self._eager[slot[at]]
            if eager.any():
                chosen &= ~eager | np.r_[True, word[at[1:]] != word[at[:-1]]]
            at = at[chosen]
            sym[at] = self._merged[slot[at]]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            sym, word, slot, rank = sym[keep], word[keep], slot[keep], rank[keep]
            touched = np.concatenate([at, at[at > 0] - 1])
            rank[touched] = _NONE
            touched = touched[touched < len(sym) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            slot[touched] = self.find(sym[touched], sym[touched + 1])
            rank[touched] = self._rank[slot[touched]]
        if not done_words:
            return sym, np.zeros(len(lengths), np.int64)
        words, merged = np.concatenate(done_words), np.concatenate(done_symbols)
        return merged[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))


class WordEncoder:
    """Encodes texts whose words tokenize independently, remembering words already met.

    Subclasses say how a text splits into words and encode lists of words to ids, each
    word's as little-endian 32-bit integers.
    """

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for a null or empty text."""
        split = [self.split(text) if text else [] for text in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known = self._known
        new = list(set().union(*split).difference(known))
        long = {}
        for at in range(0, len(new), CHUNK):
            some = new[at : at + CHUNK]
            for word, ids in zip(some, self.encode_words(some)):
                (known if len(word) <= CACHED_LENGTH else long)[word] = ids
        if long:
            known = known | long
        return [b"".join(map(known.__getitem__, words)) for words in split]


def cut_bytes(symbols: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Ids laid one word after another, cut into each word's bytes."""
    flat, ends = symbols.astype("<i4").tobytes(), (np.cumsum(counts) * 4).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]
