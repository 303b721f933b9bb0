"""Documents drawn to follow a target distribution.

Texts are described by how often their word sequences fall into a fixed number
of hash buckets. A document's weight is the mean log ratio of the target's and
the corpus's share of its buckets, and documents are drawn without replacement
by weight plus Gumbel noise that depends on the document alone.

A bucket is a CRC-32 of the sequence's bytes. Frequent words and pairs of words
are known to every task: the words with their CRC state, from which the CRC of
any longer sequence continues, and the pairs with their bucket. All others are
hashed where they are met. Both ways give the same buckets, so which words are
frequent only matters for speed. They are counted over all documents.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.ordering import numbered
from creditflow.llm.storage import slices, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

HEAD = 20_000


def words_of(texts: pa.Array) -> list[list[bytes]]:
    """Words of each text: lower-cased runs of letters, digits and non-ASCII."""
    return [text.translate(LETTERS).split() for text in texts.cast(pa.binary()).to_pylist()]


class Vocabulary:
    """Buckets of words and pairs: looked up if frequent, hashed if not."""

    def __init__(self, buckets: int, states: dict[bytes, int], pairs: dict[bytes, int]):
        self.buckets, self.states, self.pairs = buckets, states, pairs

    def state(self, word: bytes) -> int:
        """CRC-32 of ``word``."""
        found = self.states.get(word)
        return crc32(word) if found is None else found

    def pair(self, first: bytes, second: bytes) -> int:
        """Bucket of two words with a space between them."""
        both = b" " + second
        found = self.pairs.get(first + both)
        return crc32(both, self.state(first)) % self.buckets if found is None else found

    def features(self, texts: pa.Array, with_pairs: bool) -> tuple[list[bytes], np.ndarray]:
        """Packed 32-bit buckets of all features of each text, and its number of words."""
        split = words_of(texts)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        coded = pa.array(list(chain.from_iterable(split)), pa.binary()).dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        found = (np.fromiter(map(self.state, distinct), np.uint32, len(distinct)) % self.buckets).astype("<u4")[codes]
        ends = np.cumsum(sizes)
        packed = [found[e - n : e].tobytes() for e, n in zip(ends, sizes)]
        if with_pairs:
            for i, own in enumerate(split):
                packed[i] += np.fromiter(map(self.pair, own, own[1:]), "<u4").tobytes()
        return packed, sizes


def frequent(docs: DataFrame, with_pairs: bool) -> tuple[list[bytes], list[bytes]]:
    """Most frequent words and pairs of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                split = words_of(part["text"])
                words = Counter(chain.from_iterable(split))
                pairs = Counter(a + b" " + b for own in split for a, b in zip(own, own[1:])) if with_pairs else Counter()
                for found, pair in ((words, False), (pairs, True)):
                    columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64()), pa.array([pair] * len(found), pa.bool_())]
                    yield pa.RecordBatch.from_arrays(columns, names=["words", "n", "pair"])

    counts = stored(docs.select("text").mapInArrow(count, "words binary, n long, pair boolean").groupBy("pair", "words").agg(F.sum("n").alias("n")), "frequent-words")
    most = [counts.where(F.col("pair") == kind).orderBy(F.desc("n"), "words").limit(HEAD).collect() for kind in (False, True)]
    return tuple([bytes(r.words) for r in rows] for rows in most)


def bucket_features(docs: DataFrame, vocabulary: Vocabulary, with_pairs: bool) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features`` (packed buckets) of every row."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                packed, sizes = vocabulary.features(part["text"], with_pairs)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(packed, pa.binary())], names=["doc_id", "n_words", "features"])

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, n_words long, features binary")


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                totals += np.bincount(np.frombuffer(packed.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    # One row per bucket.
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, with_pairs: bool = False, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents so that they follow ``target``.

    Both tables have ``text``, read whole; null counts as empty. Returns for
    every row of ``docs`` its ``doc_id``, ``n_features``, ``weight`` (mean gain
    in thousandths, floored; 0 without features), ``score`` and ``rank`` from 1
    by falling score, null for documents not drawn. Only those with
    ``least_words`` words take part. Ties go to the smaller doc_id, missing ones
    last; repeated rows take part each and get ranks of their own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    words, pairs = frequent(texts, with_pairs)
    vocabulary = Vocabulary(buckets, {w: crc32(w) for w in words}, {p: crc32(p) % buckets for p in pairs})
    features = stored(bucket_features(texts, vocabulary, with_pairs), "bucket-features")
    corpus, aim = bucket_totals(features, buckets), bucket_totals(bucket_features(wanted, vocabulary, with_pairs), buckets)
    ratio = (aim + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (aim.sum() + buckets))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gains[np.frombuffer(p.as_buffer(), "<u4")] for p in batch["features"]]
            sizes = [len(f) for f in found]
            weights = [int(f.sum()) // n if n else 0 for f, n in zip(found, sizes)]
            columns = [batch["doc_id"], batch["n_words"], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("row", F.monotonically_increasing_id())
    scored = weighed.select("*", (F.col("weight") + noise).alias("score"), (F.col("n_words") < least_words).alias("short"))
    # Short documents come after all others, so places count those that take part.
    placed = numbered(scored, [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")], "resampling-order")
    drawn = placed.where("NOT short").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank"))
