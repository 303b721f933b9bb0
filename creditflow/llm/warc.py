"""WARC archives of crawled pages as a Spark data source.

``write_warc`` turns pages into archives: the first page with a payload is a
``response`` record, later equal ones are ``revisit`` records that refer to it.
``read_warc`` plans one partition per archive. It reads the headers of a record
first, applies record type and other header predicates to them, and skips the
payload of records or queries that do not want it: each record is a gzip member
of its own whose extra field gives its length. Archives of other writers, which
lack that field, are read through instead.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from creditflow.llm.storage import slices, stored
from creditflow.session import fresh_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)
FILE_LIST = "_archives.json"
ARCHIVE_BYTES = 1 << 28
CHUNK = 1 << 14
ESCAPED = "WARC-Target-URI-Escaped"
END = b"\r\n\r\n"

# Extra field of a gzip member: the two letters SL, the size of the data (8)
# and the length of the whole member.
EXTRA = "<2sHQ"
EXTRA_BYTES = struct.calcsize(EXTRA)
GZIP_HEAD = b"\x1f\x8b\x08\x04" + bytes(6)


def member(record: bytes) -> bytes:
    """One record as a gzip member that states its own length."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = len(GZIP_HEAD) + 2 + EXTRA_BYTES + len(body) + 8
    return b"".join([
        GZIP_HEAD, struct.pack("<H", EXTRA_BYTES), struct.pack(EXTRA, b"SL", 8, size), body,
        struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF),
    ])


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def record(page: dict, date: str) -> bytes:
    """A response or revisit record with its HTTP header and payload."""
    revisit = page["record_type"] == "revisit"
    url = page["url"]
    # Line breaks and the like cannot stand in a header.
    escaped = None if url is None else json.dumps(url, ensure_ascii=False)[1:-1]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": escaped,
        ESCAPED: "json" if escaped != url else None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "WARC-Page-ID": page["page_id"],
        "WARC-Refers-To": record_id(page["refers_to"]) if revisit else None,
        "WARC-Refers-To-Page-ID": page["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + END


class Member:
    """The gzip member at ``offset``, decompressed only as far as asked."""

    def __init__(self, source, offset: int):
        self.source, self.offset = source, offset
        source.seek(offset)
        self.waiting = source.read(CHUNK)
        self.fed = len(self.waiting)
        self.unzip = zlib.decompressobj(31)
        self.data = bytearray()
        self.length = None
        if len(self.waiting) >= 12 + EXTRA_BYTES and self.waiting[3] & 4:
            name, size, length = struct.unpack_from(EXTRA, self.waiting, 12)
            if name == b"SL" and size == 8:
                self.length = length

    def more(self) -> bool:
        """Decompress one more chunk; False at the end of the member."""
        if self.unzip.eof:
            return False
        if not self.waiting:
            self.waiting = self.source.read(CHUNK)
            self.fed += len(self.waiting)
            if not self.waiting:
                raise ValueError("truncated archive")
        self.data += self.unzip.decompress(self.waiting, CHUNK)
        self.waiting = self.unzip.unconsumed_tail
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Position after the next ``mark``, or -1."""
        while (at := self.data.find(mark, start)) < 0:
            if not self.more():
                return -1
        return at + len(mark)

    def drop(self, size: int) -> bool:
        """Pass over ``size`` bytes; False if the member ends there."""
        while size > len(self.data):
            size -= len(self.data)
            self.data.clear()
            if not self.more():
                return False
        del self.data[:size]
        while not self.data and self.more():
            pass
        return bool(self.data)

    def next_offset(self) -> int:
        """Where the next member starts."""
        if self.length is not None:
            return self.offset + self.length
        while self.more():
            self.data.clear()
        return self.offset + self.fed - len(self.unzip.unused_data)


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def read_archive(source, wanted, with_payload: bool) -> Iterator[dict]:
    """Records of one open archive whose header columns ``wanted`` accepts."""
    offset, size = 0, source.size()
    while offset < size:
        one = Member(source, offset)
        while True:
            start = one.until(END)
            fields = header_fields(bytes(one.data[:start]))
            block = int(fields.get("content-length", 0))
            row = header_row(fields)
            if wanted(row):
                read_block(one, row, fields, start, block, with_payload)
                yield row
            # Members that state their length hold one record.
            if one.length is not None or not one.drop(start + block + len(END)):
                break
        offset = one.next_offset()


def header_row(fields: dict[str, str]) -> dict:
    """Columns that the headers of a record give."""
    number = {k: int(fields[k]) if k in fields else None for k in ("warc-page-id", "warc-refers-to-page-id")}
    uri = fields.get("warc-target-uri")
    return {
        "page_id": number["warc-page-id"],
        "url": json.loads(f'"{uri}"') if ESCAPED.lower() in fields else uri,
        "record_type": fields.get("warc-type"),
        "refers_to": number["warc-refers-to-page-id"],
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": None,
        "payload": None,
    }


def read_block(one: Member, row: dict, fields: dict[str, str], start: int, block: int, with_payload: bool) -> None:
    """Add the payload and its size to ``row``.

    A payload that is read has its size and digest taken from its bytes, and
    must have the digest that the header states.
    """
    body = start
    if "application/http" in fields.get("content-type", ""):
        body = one.until(END, start)
        http = header_fields(bytes(one.data[start:body]))
        row["payload_bytes"] = int(http.get("content-length", start + block - body))
    else:
        row["payload_bytes"] = block
    if with_payload and row["record_type"] != "revisit":
        while len(one.data) < start + block and one.more():
            pass
        payload = row["payload"] = bytes(one.data[body : start + block])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields.get("warc-payload-digest", "").startswith("sha1:") and row["payload_digest"] != digest:
            raise ValueError(f"damaged payload of {row['url']}")
        row["payload_digest"], row["payload_bytes"] = digest, len(payload)


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    """Plans a partition per archive and filters on headers."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.equal: list[tuple[str, list]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if column in ("page_id", "url", "record_type", "refers_to", "payload_digest"):
                self.equal.append((column, [one.value] if isinstance(one, EqualTo) else list(one.value)))
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        source, root = arrow_fs.FileSystem.from_uri(self.path)
        listed = f"{root}/{FILE_LIST}"
        if source.get_file_info(listed).type == arrow_fs.FileType.File:
            with source.open_input_stream(listed) as stream:
                names = json.loads(stream.read())
        else:
            names = sorted(f.base_name for f in source.get_file_info(arrow_fs.FileSelector(root)) if f.base_name.endswith(".warc.gz"))
        return [Archive(f"{self.path}/{name}") for name in names]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:  # Spark reads once even when there is no archive.
            return
        source, name = arrow_fs.FileSystem.from_uri(partition.path)

        def wanted(row: dict) -> bool:
            return all(row[column] in values for column, values in self.equal)

        with source.open_input_file(name) as archive:
            for row in read_archive(archive, wanted, "payload" in self.columns):
                yield tuple(row[c] for c in self.columns)


class WarcWriter(DataSourceArrowWriter):
    """Writes archives per task and lists those of successful tasks."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        target, root = arrow_fs.FileSystem.from_uri(self.path)
        target.create_dir(root, recursive=True)
        partition, names, out = TaskContext.get().partitionId(), [], None
        for batch in iterator:
            for part in slices(batch, "payload"):
                for page in part.to_pylist():
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        names.append(f"pages-{partition:06d}-{len(names):04d}-{uuid.uuid4().hex}.warc.gz")
                        out = target.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    out.write(member(record(page, self.date)))
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        target, root = arrow_fs.FileSystem.from_uri(self.path)
        target.create_dir(root, recursive=True)
        with target.open_output_stream(f"{root}/{FILE_LIST}") as out:
            out.write(json.dumps(sorted(n for m in messages if m for n in m.names)).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def archive_rows(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as rows for :class:`WarcWriter`: SHA-1, record type and reference."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.unhex(F.sha1("payload")).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    first = stored(
        keyed.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("digest", "payload_bytes")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 AND first_id IS NOT NULL")
        .drop("n"),
        "warc-payloads",
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return keyed.join(first, ["digest", "payload_bytes"], "left").select(
        "page_id", "url",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
        "digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_warc(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> str:
    """Write ``page_id``, ``url`` and ``html`` of every page as WARC records.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    smallest page_id is a response and the others revisit it; shorter payloads
    are always responses. A null ``html`` is an empty payload and a null
    ``url`` leaves out the target. Repeats of the smallest page_id are all
    responses; a page without an id revisits one that has an id. Returns the
    folder, by default a new one under the shared checkpoint folder.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    folder = folder or fresh_dir(spark, "warc")
    archive_rows(pages, least_bytes).write.format("warc").mode("append").save(folder)
    return folder


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of the archives in ``folder``; without ``payload`` no payload is
    decompressed. Turns on the session's predicate pushdown for such sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    schema = SCHEMA if payload else SCHEMA.rpartition(",")[0]
    return spark.read.format("warc").schema(schema).load(folder)
