"""Token ids in compact binary files, written and read by Spark tasks.

A file holds some consecutive documents. Its ids are replaced by their rank of
frequency in the file, so common tokens are small numbers, and each number
takes as many bytes as it needs. The byte counts are kept apart, four to a
control byte, which lets numpy decode a whole file by one table lookup:

    magic            8 bytes
    sizes            4 x uint64: documents, tokens, ranked ids, data bytes
    has_id           1 byte per document
    doc_id           int64 per document
    n_tokens         int64 per document
    ranked           uint32 per distinct id, most frequent first
    control          1 byte per four tokens, two bits each (bytes used less 1)
    data             1 to 4 little-endian bytes per token
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from creditflow.llm.segments import WordCache
from creditflow.llm.storage import kept_by_worker, shuffle_width, slices, stored
from creditflow.session import fresh_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"TOKRANK1"
FILE_TOKENS = 1 << 22

# Pieces of Latin text that the tokenizer splits at both ends whatever is next to
# them; they go to its merging step directly. A word with anything else in it,
# an apostrophe for one, takes the tokenizer's whole way.
PLAIN_PIECES = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)|\n(?!\s)").findall

_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
# Which of four bytes each of a control byte's four numbers uses.
USED = (np.arange(4)[None, None, :] <= _CODES[:, :, None]).reshape(256, 16)


def default_tokenizer_file() -> str:
    """The 50k tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_encoder(tokenizer_file: str, words: int = 250_000, pieces_kept: int = 200_000) -> Callable[[], WordCache]:
    """Maker of an encoder for whole texts.

    The file is read here and travels with the job, so executors need no copy.
    Strings of special tokens in a text are ordinary text. ``words`` and
    ``pieces_kept`` bound the caches: smaller ones take less memory and more time.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        # The model spells bytes as printable characters.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        spelling = str.maketrans({chr(c): spell(chr(c))[0][0] for c in range(256)})
        merge = tokenizer.model.tokenize

        class Pieces(dict):
            def __missing__(self, piece: str) -> bytes:
                if len(self) > pieces_kept:
                    self.clear()
                found = self[piece] = array("I", [t.id for t in merge(piece.translate(spelling))]).tobytes()
                return found

        pieces = Pieces()

        def encode(words: list[str]) -> list[bytes]:
            packed, others = [], []
            for i, word in enumerate(words):
                split = PLAIN_PIECES(word)
                if "".join(split) == word:
                    packed.append(b"".join([pieces[piece] for piece in split]))
                else:
                    packed.append(b"")
                    others.append(i)
            rest = tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
            for i, encoding in zip(others, rest):
                packed[i] = array("I", encoding.ids).tobytes()
            return packed

        return WordCache(encode, limit=words)

    return make


def encode_file(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """Contents of one file."""
    frequency = np.bincount(ids)
    ranked = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)].astype("<u4")
    rank_of = np.zeros(len(frequency), "<u4")
    rank_of[ranked] = np.arange(len(ranked), dtype="<u4")
    numbers = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    numbers[: len(ids)] = rank_of[ids]
    codes = ((numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 16)[USED[control]]
    sizes = np.array([len(doc_ids), len(ids), len(ranked), len(data)], "<u8")
    known = np.array([i is not None for i in doc_ids], np.uint8)
    keys = np.array([i or 0 for i in doc_ids], "<i8")
    return b"".join([MAGIC, *(a.tobytes() for a in (sizes, known, keys, counts.astype("<i8"), ranked, control, data))])


def decode_file(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, tokens per document and all ids of one file."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    at = len(MAGIC)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, n, at)
        at += found.nbytes
        return found

    docs, tokens, distinct, size = map(int, take("<u8", 4))
    known, keys, counts, ranked = take("u1", docs), take("<i8", docs), take("<i8", docs), take("<u4", distinct)
    control, data = take("u1", -(-tokens // 4)), take("u1", size)
    octets = np.zeros((len(control), 16), np.uint8)
    octets[USED[control]] = data
    ids = ranked[octets.reshape(-1).view("<u4")[:tokens]]
    return [int(k) if has else None for k, has in zip(keys, known)], counts, ids


def write_token_files(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode every row's whole ``text`` and write the ids in doc_id order.

    Returns one row per file: ``path``, ``partition``, ``part``, ``n_docs``
    and ``n_tokens``. ``end_id`` is appended to each document. A null text
    counts as empty, rows without a doc_id come first, repeated rows are
    written each time, and no rows give no files. Files go to a new folder
    under the shared checkpoint folder; files of attempts that failed are not
    in the returned list, so readers never see them.
    """
    encoder = kept_by_worker(docs.sparkSession, word_encoder(tokenizer_file or default_tokenizer_file()))
    folder = fresh_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode
        target, root = arrow_fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        partition, part = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        counts: list[np.ndarray] = []
        encoded: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            name = f"{partition:06d}-{part:06d}-{uuid.uuid4().hex}.tokens"
            with target.open_output_stream(f"{root}/{name}") as out:
                out.write(encode_file(doc_ids, np.concatenate(counts), np.concatenate(encoded)))
            row = {"path": f"{folder}/{name}", "partition": partition, "part": part, "n_docs": len(doc_ids), "n_tokens": size}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for rows in slices(batch, "text"):
                ids, n = encode(rows["text"].to_pylist())
                doc_ids += rows["doc_id"].to_pylist()
                encoded.append(np.insert(ids, np.cumsum(n), end_id))
                counts.append(n + 1)
                size += len(encoded[-1])
                if size >= FILE_TOKENS:
                    yield flush()
                    doc_ids, counts, encoded, size, part = [], [], [], 0, part + 1
        if doc_ids:
            yield flush()

    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return stored(ordered.mapInArrow(write, "path string, partition long, part long, n_docs long, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents in the files that :func:`write_token_files` listed.

    Returns ``doc_id``, ``start`` (tokens of all documents before it) and
    ``packed_ids``, the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("partition").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this running sum stays small at any size.
    offsets = files.groupBy("partition").agg(F.sum("n_tokens").alias("n")).select(
        "partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    placed = files.join(offsets, "partition").select(
        "path", (F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                source, name = arrow_fs.FileSystem.from_uri(path)
                with source.open_input_stream(name) as stream:
                    doc_ids, counts, ids = decode_file(stream.read())
                ends = np.cumsum(counts)
                packed = [ids[e - n : e].tobytes() for e, n in zip(ends, counts)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - counts), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "packed_ids"])

    spread = placed.repartition(shuffle_width(files.sparkSession), "path")
    return spread.mapInArrow(read, "doc_id long, start long, packed_ids binary")
