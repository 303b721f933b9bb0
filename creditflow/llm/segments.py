"""Encoding texts word by word with a cache of repeated words.

Byte-level tokenizers split a text before merging, and a split always falls in
front of a single space between two visible characters. A text can therefore
be cut there and each distinct word encoded once. Arrow numbers the distinct
words of a slice of texts, new ones are encoded together, and numpy puts the
ids of all words in place.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space in a row is one run, which must be split as a whole.
RUNS = re.compile(r" \s").search
SINGLE_SPACES = re.compile(r"(?<=\S) (?=\S)").split


class WordCache:
    """Encodes texts to 32-bit ids.

    ``encode_words`` gives the ids of each of many texts, packed as bytes. The
    cache keeps between ``limit`` and twice as many of the latest words, none
    of them over ``longest`` characters.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], limit: int = 250_000, longest: int = 64):
        self.encode_words = encode_words
        self.limit = limit
        self.longest = longest
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> list[bytes]:
        """Packed ids of each of the distinct ``words`` behind a space."""
        recent, older = self.recent, self.older
        packed = [recent.get(w) for w in words]
        unseen = [i for i, p in enumerate(packed) if p is None]
        missing = []
        for i in unseen:
            packed[i] = older.get(words[i])
            if packed[i] is None:
                missing.append(i)
        for i, ids in zip(missing, self.encode_words([" " + words[i] for i in missing])):
            packed[i] = ids
        if len(recent) > self.limit:
            self.older, self.recent = recent, {}
            recent = self.recent
        for i in unseen:
            if len(words[i]) <= self.longest:
                recent[words[i]] = packed[i]
        return packed

    def place(self, texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Packed ids of the distinct words, which of them each text is made of
        in order, and where each text starts in that order."""
        split = [SINGLE_SPACES(t) if RUNS(t) else t.split(" ") for t in texts]
        words = pa.array(list(chain.from_iterable(s[1:] for s in split)), pa.string()).dictionary_encode()
        heads = [s[0] for s in split]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        starts = np.cumsum(sizes) - sizes
        order = np.empty(sizes.sum(), np.int64)
        inside = np.ones(len(order), bool)
        inside[starts] = False
        order[inside] = words.indices.to_numpy()
        order[starts] = len(words.dictionary) + np.arange(len(texts))
        return self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()) + self.encode_words(heads), order, starts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of ids of every text."""
        if not texts:
            return np.zeros(0, np.int64)
        packed, order, starts = self.place(texts)
        return np.add.reduceat(np.fromiter(map(len, packed), np.int64, len(packed))[order] // 4, starts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and their number for each."""
        if not texts:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        packed, order, starts = self.place(texts)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        found = np.cumsum(sizes) - sizes
        each = sizes[order]
        ends = np.cumsum(each)
        ids = np.frombuffer(b"".join(packed), "<u4")[np.repeat(found[order] - ends + each, each) + np.arange(ends[-1])]
        return ids, np.add.reduceat(each, starts)
