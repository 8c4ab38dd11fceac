"""WARC archives written in parallel, with the same files on every run.

Records are dealt to shards by ranges of their page id and sorted within each.
A shard's task starts a new file whenever the compressed size reaches a limit.
Files are written under temporary names; the manifest that Spark commits names one
attempt of each task, and only its files get their final names. A lost executor
thus leaves nothing but stray temporary files.

Payloads that repeat are stored once: the record with the smallest id is a
``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.ranges import range_bounds, range_number
from stationflow.llm.storage import saved

FILE_BYTES = 1 << 30
# Pages carry no fetch time; archives state this one unless told otherwise.
NO_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "shard int, number int, temporary string, path string, records long, bytes long, sha1 string"
_RECORD = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
_READ_BYTES = 1 << 20


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, as Spark or the user writes its address."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One uncompressed record with its lengths and digests worked out from the payload."""
    digest = _base32(hashlib.sha1(payload).digest())
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "WARC-Refers-To-Page-ID": refers_to if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


class _Roller:
    """Files of one shard: the open one, and a manifest row for each that is complete."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.folder, self.shard, self.limit = folder, shard, limit
        self.store, self.root = _open(folder)
        self.file, self.done = None, []

    def add(self, member: bytes) -> None:
        if self.file is None:
            self.name = f"{self.shard:06}-{len(self.done):05}"
            self.temporary = f"_temporary/{self.name}-{uuid.uuid4().hex}"
            self.store.create_dir(f"{self.root}/_temporary", recursive=True)
            self.file = self.store.open_output_stream(f"{self.root}/{self.temporary}", compression=None)
            self.records, self.bytes, self.sha1 = 0, 0, hashlib.sha1()
        self.file.write(member)
        self.sha1.update(member)
        self.records += 1
        self.bytes += len(member)
        if self.bytes >= self.limit:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            final = f"{self.name}.warc.gz"
            self.done.append((self.shard, len(self.done), self.temporary, final, self.records, self.bytes, self.sha1.hexdigest()))
            self.file = None


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_MANIFEST_ARROW = pa.schema(
    [("shard", pa.int32()), ("number", pa.int32()), ("temporary", pa.string()), ("path", pa.string())]
    + [("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())]
)
_RECORD_ARROW = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _shard_writer(folder: str, file_bytes: int, min_revisit_bytes: int, date: str):
    """Task that writes a sorted shard. A row with ``refers_to`` announces what the
    page rows of the same id and digest after it refer to."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = announced = first = None
        written = None
        for batch in batches:
            for shard, page_id, digest, refers_to, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                key = (page_id, digest)
                if refers_to is not None:
                    announced, first = key, refers_to
                    continue
                payload = (html or "").encode("utf-8", "replace")
                refers_to = first if key == announced else page_id if key == written else None
                revisit = refers_to is not None and len(payload) >= min_revisit_bytes
                roller = roller or _Roller(folder, shard, file_bytes)
                roller.add(gzip.compress(warc_record(page_id, url, payload, refers_to, revisit, date), 6, mtime=0))
                written = key
        if roller:
            roller.close()
            yield _rows(roller.done, _MANIFEST_ARROW)

    return write


def write_warc(
    pages: DataFrame,
    folder: str,
    shards: int | None = None,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
    date: str = NO_DATE,
) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files to a new ``folder``; return the manifest.

    ``shards`` defaults to the session's number of shuffle partitions. A null html
    is an empty payload, and other columns are ignored. Of pages with equal
    payloads of at least ``min_revisit_bytes``, all but the one with the smallest
    id become revisits; if a page row repeats, its copies revisit the first. Pages
    without an id are written first, as responses. An empty table gives no files.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit(""))
    page_id = F.col("page_id").cast("long").alias("page_id")
    digest = F.sha1(payload.cast("binary")).alias("digest")
    light = saved(pages.select(page_id, digest, F.octet_length(payload).cast("long").alias("size")), "warc-digests")
    firsts = light.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    revisits = light.select("page_id", "digest").join(firsts.where("copies > 1"), "digest").where("page_id <> first_id")

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = light.withColumn("size", F.col("size") + 1)
    bounds = range_bounds(sized, "page_id", "size", shards)
    rows = pages.select(page_id, digest, F.lit(None).cast("long").alias("refers_to"), F.col("url").cast("string"), "html")
    notes = revisits.select("page_id", "digest", F.col("first_id").alias("refers_to"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    dealt = (
        rows.unionByName(notes)
        .select(range_number("page_id", bounds).alias("shard"), "*")
        .repartitionById(len(bounds) + 1, F.col("shard"))
        .sortWithinPartitions("page_id", "digest", F.col("refers_to").desc_nulls_last(), "url")
    )
    manifest = saved(dealt.mapInArrow(_shard_writer(folder, file_bytes, min_revisit_bytes, date), _MANIFEST), "warc-manifest")

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # a repeated task finds the files that it has already moved
                if store.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['path']}")
            yield batch

    manifest.mapInArrow(commit, _MANIFEST).drop("temporary").write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def warc_members(stream, digest=None) -> Iterator[bytes]:
    """The decompressed members of a gzip stream, one record each.

    ``digest``, a hash object, is updated with all bytes read.
    """

    def more() -> bytes:
        data = stream.read(_READ_BYTES)
        if digest is not None:
            digest.update(data)
        return data

    inflate, parts = zlib.decompressobj(31), []
    data = more()
    while data:
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
        data = data or more()


def parse_record(record: bytes) -> tuple:
    """Fields of a record in the order of the reader's columns, checked against its digest.

    A revisit has no payload; its length and digest are those of the page it saw.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return number("WARC-Page-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To-Page-ID"), size, digest, payload if kind == "response" else None


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive that ``write_warc`` made, each file read by one task.

    A file that isn't what the manifest says, for example one that was cut short, fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for path, records, sha1 in zip(*(column.to_pylist() for column in batch.columns)):
                rows, size, found, digest = [], 0, 0, hashlib.sha1()
                with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    for member in warc_members(stream, digest):
                        found += 1
                        rows.append(parse_record(member))
                        size += len(member)
                        if size > 8 * _READ_BYTES:
                            yield _rows(rows, _RECORD_ARROW)
                            rows, size = [], 0
                if (found, digest.hexdigest()) != (records, sha1):
                    raise ValueError(f"{path} is damaged: {found} of {records} records were read")
                yield _rows(rows, _RECORD_ARROW)

    manifest = spark.read.parquet(f"{folder}/_manifest")
    files = max(manifest.count(), 1)
    dealt = manifest.repartition(min(files, 100_000), "path").select("path", "records", "sha1")
    return dealt.mapInArrow(read, _RECORD)
