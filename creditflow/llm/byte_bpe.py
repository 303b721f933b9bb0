"""Byte-level byte-pair encoding and decoding by merge ranks.

Merges are taken from a rank queue: a bucket per merge rank holds the positions
of a linked list of parts where that merge applies, and a two-level bitmap of
the buckets in use gives the next rank by find-first-set. Entries whose pair
has changed since are skipped. A pre-token of n bytes costs O(n log n) whatever
its length, so runs of a hundred thousand symbols are fine.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from creditflow.llm.segments import WordCache
from creditflow.llm.storage import convert_column, kept_by_worker

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Split pattern of the vocabulary's tokenizer.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_BITS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class RankQueue:
    """Buckets of positions by merge rank, with a two-level bitmap of the
    ranks whose bucket is in use."""

    def __init__(self, ranks: int):
        self.filled = 0
        self.words = [0] * (ranks // WORD_BITS + 1)
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int, positions: list[int]) -> None:
        self.buckets[rank] = positions
        word, bit = divmod(rank, WORD_BITS)
        self.words[word] |= 1 << bit
        self.filled |= 1 << word

    def close(self, rank: int) -> None:
        del self.buckets[rank]
        word, bit = divmod(rank, WORD_BITS)
        self.words[word] ^= 1 << bit
        if not self.words[word]:
            self.filled ^= 1 << word

    def lowest(self) -> int:
        """Lowest rank in use, by find-first-set on both levels."""
        word = (self.filled & -self.filled).bit_length() - 1
        bits = self.words[word]
        return word * WORD_BITS + (bits & -bits).bit_length() - 1


class ByteBpe:
    """Encoder and decoder over merge ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        size = max(ranks.values(), default=0) + 1
        self.queue = RankQueue(size)
        tokens = [b""] * size
        self.single = np.zeros(1 << 8, np.int32)
        self.double = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) == 1:
                self.single[token[0]] = rank
            elif len(token) == 2:
                self.double[token[0] << 8 | token[1]] = rank
        self.tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of every text; each match of the split pattern is
        merged alone."""
        split = [self.split(text) for text in texts]
        pieces = [piece.encode() for found in split for piece in found]
        if not pieces:
            return [b""] * len(texts)
        # Equal pieces of different texts are merged once.
        place = {piece: i for i, piece in enumerate(dict.fromkeys(pieces))}
        tokens, ends = self.merge(list(place))
        packed = tokens.tobytes()
        cuts = [0, *(ends * 4).tolist()]
        ids = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
        found = map(ids.__getitem__, map(place.__getitem__, pieces))
        return [b"".join(islice(found, len(own))) for own in split]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces``, none of them empty, and where each piece ends.

        All pieces share one linked list and one queue, but no merge crosses
        from one to the next. A piece that is a token itself is not merged.
        """
        data = b"".join(pieces)
        octets = np.frombuffer(data, np.uint8).astype(np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        done = np.repeat(whole >= 0, sizes)
        first = np.where(done, -1, self.single[octets])
        first[starts[whole >= 0]] = whole[whole >= 0]
        pairs = np.append(self.double[octets[:-1] << 8 | octets[1:]], -1).astype(np.int32)
        pairs[done] = -1
        pairs[starts[1:] - 1] = -1
        links = np.arange(-1, len(data), dtype=np.int32)
        links[starts] = links[-1] = -1

        # Buckets are kept in falling order, so the leftmost pops first.
        order = np.argsort(-pairs, kind="stable")[: np.count_nonzero(pairs >= 0)][::-1]
        present, cuts = np.unique(pairs[order], return_index=True)
        queue = self.queue
        for rank, positions in zip(present.tolist(), np.split(order, cuts[1:])):
            queue.open(rank, positions.tolist())

        tokens, waiting, before = (array("i", a.astype(np.int32).tobytes()) for a in (first, pairs, links))
        after = array("i", range(1, len(data) + 1))
        find, buckets = self.ranks.get, queue.buckets
        while queue.filled:
            rank = queue.lowest()
            bucket = buckets[rank]
            bucket.sort(reverse=True)
            while bucket:
                at = bucket.pop()
                if waiting[at] != rank:
                    continue
                gone = after[at]
                end = after[at] = after[gone]
                tokens[at] = rank
                tokens[gone] = waiting[at] = waiting[gone] = -1
                lowest = rank
                if before[end] >= 0:
                    before[end] = at
                    new = find(data[at : after[end]])
                    if new is not None:
                        waiting[at] = lowest = new
                        if new in buckets:
                            buckets[new].append(at)
                        else:
                            queue.open(new, [at])
                left = before[at]
                if left >= 0:
                    new = find(data[left:end])
                    if new is None:
                        waiting[left] = -1
                    else:
                        waiting[left] = new
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            queue.open(new, [left])
                        if new < lowest:
                            lowest = new
                if lowest < rank:
                    break
            if not bucket:
                queue.close(rank)
        ids = np.frombuffer(tokens, np.int32)
        real = ids >= 0
        return ids[real].astype("<u4"), np.cumsum(real)[starts + sizes - 1]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Bytes that each list of ids stands for; a null list is empty."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        octets = self.tokens.take(ids.flatten())
        _, places, data = octets.buffers()
        offsets = np.frombuffer(places, np.int32)[octets.offset :][np.append(0, ends)]
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), data])


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row's whole ``text``.

    A null text counts as empty and has no ids. Rows keep their multiplicity;
    other columns are not carried.
    """
    ranks = read_ranks(rank_file or default_rank_file())
    cache = kept_by_worker(docs.sparkSession, lambda: WordCache(ByteBpe(ranks).encode, limit=120_000))

    def make():
        encode = cache().encode

        def convert(texts: pa.Array) -> pa.Array:
            ids, counts = encode(texts.to_pylist())
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view("<i4")))

        return convert

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return convert_column(texts, "text", "ids", ArrayType(IntegerType()), make)


def decode_ids(tokens: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Replace the column ``ids`` by ``decoded``, the bytes they stand for."""
    ranks = read_ranks(rank_file or default_rank_file())
    return convert_column(tokens, "ids", "decoded", BinaryType(), lambda: ByteBpe(ranks).decode)
