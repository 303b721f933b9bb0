"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per position of a 64-bit hash: set when more than
half of a document's word shingles have it set. Two documents link when their
fingerprints differ in few bits.

Search uses an inverted index over the eight bytes of the fingerprints. Two
fingerprints within d bits agree in at least 8 - d byte positions, so in one
half of the word they agree in at least half of those; lists keyed by that
many bytes of one half hold every link. Inside a list the shared positional
bytes of two entries are tallied, pairs under the guaranteed minimum are
passed over, and the rest are verified bit by bit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from creditflow.llm.storage import convert_column, stored
from creditflow.operators.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES = 8
HASH_SEED = 42
# Shingles whose bits are counted at a time.
COUNT_ROWS = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 when it has no words.

    A-Z are lower-cased and words are what ASCII white space separates.
    Repeated shingles count each time; a text shorter than one shingle is one
    shingle of all its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(row), HASH_SEED) for row in rows), np.uint64)
    ones = np.zeros(BYTES * 8, np.int64)
    for start in range(0, len(hashes), COUNT_ROWS):
        octets = hashes[start : start + COUNT_ROWS].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (long) of every row's whole ``text``; a null
    text counts as empty."""

    def make():
        def convert(texts: pa.Array) -> pa.Array:
            return pa.array([fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

        return convert

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return convert_column(texts, "text", "simhash", LongType(), make)


def index_masks(max_distance: int) -> list[int]:
    """Byte masks (signed longs) whose lists hold every pair within
    ``max_distance`` bits: all ways to pick, in either half of the bytes, as
    many as one half must share."""
    shared = -(-(BYTES - max_distance) // 2)
    masks = []
    for half in (range(BYTES // 2), range(BYTES // 2, BYTES)):
        for chosen in combinations(half, shared):
            mask = sum(0xFF << (8 * i) for i in chosen)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def linked_groups(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Index of the first value that each of ``values`` reaches by links."""
    differ = values[:, None] ^ values[None, :]
    shared = (differ.view(np.uint8).reshape(len(values), len(values), BYTES) == 0).sum(axis=2)
    near = (shared >= BYTES - max_distance) & (np.bitwise_count(differ.view(np.uint64)) <= max_distance)
    first = np.arange(len(values))
    while True:
        reached = np.where(near, first[None, :], len(values)).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def fingerprint_links(distinct: DataFrame, max_distance: int = 3, block: int = 512) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within
    ``max_distance`` bits of each other.

    ``distinct`` has one row per fingerprint (``simhash``). The links join the
    same fingerprints into the same components as all pairs would, but are
    fewer than the entries compared. A list longer than ``block`` is cut into
    blocks by hash and every two blocks are compared in a task of their own,
    so a large group of near copies is neither held nor emitted whole.
    """
    masks = index_masks(max_distance)
    entries = distinct.select(
        "simhash",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("slot"), F.col("simhash").bitwiseAND(m).alias("octets")) for i, m in enumerate(masks)])
        ).alias("entry"),
    ).select("simhash", "entry.*")
    lists = (
        entries.groupBy("slot", "octets")
        .count()
        .where("count > 1")
        .select("slot", "octets", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    )
    mine = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    compared = (
        entries.join(stored(lists, "simhash-lists"), ["slot", "octets"])
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("slot", "octets", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "simhash")
    )
    keys = ["slot", "octets", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches_of(batches), [None]):
            if batch is None:
                rows, held = held, None
            else:
                rows = batch if held is None else np.concatenate([held, batch])
                # The last group may go on in the next batch.
                last = rows[-1, :-1]
                whole = len(rows)
                while whole and (rows[whole - 1, :-1] == last).all():
                    whole -= 1
                rows, held = rows[:whole], rows[whole:]
            if rows is None or not len(rows):
                continue
            starts = np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)])
            a, b = [], []
            for start, end in zip(starts, [*starts[1:], len(rows)]):
                if end - start > 1:
                    values = rows[start:end, -1]
                    first = linked_groups(values, max_distance)
                    moved = first != np.arange(len(values))
                    a.append(values[moved])
                    b.append(values[first[moved]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return compared.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long").distinct()


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Arrow batches as integer matrices, one row per entry."""
    for batch in batches:
        if batch.num_rows:
            yield np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id that chains of links reach, the
    row's own included. Documents without words share fingerprint 0 and link
    like any others. Rows without a doc_id link too but never name a group;
    a group of such rows alone has a null component_id. Repeated rows are
    returned as often as they come; only ``doc_id`` and ``text`` are read.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(fingerprint_links(distinct.select("simhash"), max_distance))
    rooted = distinct.join(roots, distinct["simhash"] == roots["node"], "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(groups, "root").select("simhash", "component_id"), "simhash-groups")
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")
