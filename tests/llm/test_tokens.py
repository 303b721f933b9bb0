import itertools

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditflow.llm import byte_bpe, packing, storage, token_files
from creditflow.llm.segments import WordCache

# Deliberately awkward texts, made up for the test.
TEXTS = [
    "", " ", "   ", "a  b", " lead", "trail ", "\n\n x \n", "it's we'll", "12 345 x9", "naïve café, 漢字 😀!", "ab" * 4000,
    "%" * 3000, "word, word. word! Word", " no-break　wide", "a\t b \tc", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_rank_file()))


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(token_files.default_tokenizer_file())
    loaded.encode_special_tokens = True
    return loaded


@pytest.fixture(scope="module")
def file_encoder():
    return token_files.word_encoder(token_files.default_tokenizer_file())()


def test_ids_equal_tiktoken(encoder, reference):
    cache = WordCache(encoder.encode, limit=20, longest=5)
    expected = [reference.encode_ordinary(text) for text in TEXTS]
    assert [np.frombuffer(p, "<u4").tolist() for p in encoder.encode(TEXTS)] == expected
    assert encoder.decode(pa.array([None, *expected], pa.list_(pa.int32()))[1:]).to_pylist() == [t.encode() for t in TEXTS]
    for _ in range(3):
        ids, counts = cache.encode(TEXTS)
        assert [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])] == expected
        assert cache.count(TEXTS).tolist() == counts.tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="aabtionhe \n\t's1.%é漢", max_size=60))
def test_any_text_equals_tiktoken(encoder, reference, text):
    ids = reference.encode_ordinary(text)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids
    assert WordCache(encoder.encode).encode([text])[0].tolist() == ids


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet="aabtionhe \n\t's1.%é漢\x1c", max_size=60), max_size=4))
def test_cached_words_equal_whole_texts(tokenizer, file_encoder, texts):
    ids, counts = file_encoder.encode(texts)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == [i for e in expected for i in e]


def test_encode_and_decode_tables(spark, encoder):
    docs = spark.createDataFrame([(1, "some text", "clash"), (1, "some text", "clash"), (None, None, None)], "doc_id LONG, text STRING, ids STRING")
    encoded = byte_bpe.encode_texts(docs)
    ids = np.frombuffer(encoder.encode(["some text"])[0], "<u4").tolist()
    assert sorted((r.doc_id or 0, r.ids) for r in encoded.collect()) == [(0, []), (1, ids), (1, ids)]
    assert sorted(bytes(r.decoded) for r in byte_bpe.decode_ids(encoded).collect()) == [b"", b"some text", b"some text"]


def test_token_files_hold_every_document_in_order(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 500)
    monkeypatch.setattr(storage, "SLICE_ROWS", 50)
    texts = dict(enumerate([*TEXTS, None, *(f"row {i} of many" for i in range(400))]))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id LONG, text STRING, path STRING").repartition(7)
    files = token_files.write_token_files(docs)
    assert files.count() > 3
    start = 0
    for row in sorted(token_files.read_token_files(files).collect()):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.packed_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0))).collect() == []


def test_file_format_round_trip():
    ids = np.array([0, 1, 1, 70_000, 70_000, 70_000, 2**24 + 5, 300, 9], np.int64)
    found = token_files.decode_file(token_files.encode_file([None, 4, -2], np.array([2, 0, 7]), ids))
    assert found[0] == [None, 4, -2] and found[1].tolist() == [2, 0, 7] and found[2].tolist() == ids.tolist()


def test_boundaries_have_least_padding():
    draw = np.random.default_rng(4)
    for _ in range(60):
        lengths = sorted(draw.choice(40, draw.integers(1, 9), replace=False).tolist())
        counts = draw.integers(1, 20, len(lengths)).tolist()
        for buckets in (1, 2, 3, 12):
            def padded(bounds):
                return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

            options = (o for k in range(1, buckets + 1) for o in itertools.combinations(lengths, k) if o[-1] == lengths[-1])
            found = packing.bucket_boundaries(lengths, counts, buckets)
            assert len(found) <= buckets and padded(found) == min(map(padded, options))


def test_batches_hold_every_token_once(spark):
    counts = spark.createDataFrame([(i, i % 97) for i in range(1000)] + [(None, 30), (5, 5), (7, None)], "doc_id LONG, n_tokens LONG")
    rows = packing.pack(counts, max_length=40, buckets=3, batch_tokens=200).toPandas()
    assert rows.n_tokens.sum() == counts.toPandas().n_tokens.sum()
    assert (rows.n_tokens <= rows.bucket_length).all() and rows.bucket_length.nunique() <= 3
    for length, group in rows.groupby("bucket_length"):
        full = 200 // length
        assert not group.duplicated(["batch", "slot"]).any()
        assert (group.groupby("batch").size().sort_index().iloc[:-1] == full).all()
        assert group.batch.max() == (len(group) - 1) // full
    assert packing.pack(counts.limit(0)).collect() == []


def test_token_counts_of_whole_texts(spark, encoder):
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id LONG, text STRING")
    assert {r.doc_id: r.n_tokens for r in packing.token_counts(docs).collect()} == {1: len(encoder.encode(["two words"])[0]) // 4 + 1, 2: 1}
