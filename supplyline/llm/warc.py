"""WARC archives compressed with Zstandard: one frame per record, and a shared dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.session import shared_dir

_DICTIONARY_FRAME = 0x184D2A5D
_BLOCK = 1 << 20
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"


class ArchiveError(ValueError):
    """The file is not a valid archive."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record. A revisit carries the digest and length of its payload, but not the payload."""
    body = b"" if kind == "revisit" else payload
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Payload-Length": str(len(payload)), "Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(body)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _frames(file: BinaryIO) -> Iterator[bytes]:
    """The decompressed frames of an archive, one at a time."""
    data = file.read(8)
    if not data:
        return
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        content = file.read(size)
        if len(content) != size:
            raise ArchiveError("the dictionary is cut off")
        if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while True:
        data = data or file.read(_BLOCK)
        if not data:
            return
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(_BLOCK)):
                raise ArchiveError("the last record is cut off")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a frame is damaged: {error}") from error
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """The records of an archive as tuples in the order of ``RECORD``. Raises ``ArchiveError`` at the first invalid one."""
    for frame in _frames(file):
        head, mark, rest = frame.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        if not mark or not version.startswith("WARC/1."):
            raise ArchiveError("a record has no WARC header")
        headers = {k.strip().lower(): v.strip() for k, found, v in (line.partition(":") for line in lines) if found}
        if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
            raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
        if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
            raise ArchiveError("a record's length differs from its header")
        payload, digest = rest[:-4], headers.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = headers["warc-type"] == "revisit"
        if digest and not revisit and digest != payload_digest(payload):
            raise ArchiveError("a payload differs from its digest")
        length = int(headers.get("warc-payload-length", len(payload)))
        yield (headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-target-uri"),
               headers.get("warc-refers-to", "").strip("<>") or None, digest or None, length, None if revisit else payload)


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = 64 << 20,
                   level: int = 3) -> list[str]:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the archives' paths.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it. A null page
    has an empty payload. ``folder`` is a URI that all executors can write to.
    Each task writes archives of about ``archive_bytes`` payload bytes under a
    name of its own and only completed ones are returned, so a task that runs
    twice does no harm.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    first = pages.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").select("digest", "first")
    rows = pages.join(first, "digest", "left").select("page_id", "url", "payload", F.nullif("first", "page_id").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = path = compressor = None
        size = 0
        for batch in batches:
            table = batch.to_pydict()
            for page, url, payload, earlier in zip(table["page_id"], table["url"], table["payload"], table["refers_to"]):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                    out, size = store.open_output_stream(path), 0
                    dictionary = _train([x[:_BLOCK // 16] for x in table["payload"][:500]])
                    if dictionary:
                        content = dictionary.as_bytes()
                        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content)
                    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
                kind = "response" if earlier is None else "revisit"
                out.write(compressor.compress(
                    record(kind, f"urn:page:{page}", url, payload, None if earlier is None else f"urn:page:{earlier}")))
                size += len(payload)
                if size >= archive_bytes:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return [row.path for row in rows.mapInArrow(write, "path string").collect()]


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for payloads like these, or none if they are too few or too small to learn from."""
    try:
        return zstandard.train_dictionary(1 << 15, [x for x in samples if x], k=256, d=8)
    except zstandard.ZstdError:
        return None


def read_archives(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """All records of the given archives (paths on the file system of ``folder``), as ``RECORD``.

    Archives are read as streams, a record at a time. An invalid one fails the job.
    """
    schema = pa.schema([(f, t) for f, t in zip(
        [x.split()[0] for x in RECORD.split(", ")], [pa.string()] * 5 + [pa.int64(), pa.binary()])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path) as file:
                    for row in read_records(file):
                        rows.append(row)
                        size += len(row[-1] or b"") + 500
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    return listed.repartition(max(1, len(paths))).mapInArrow(read, RECORD)


def _with_file_system(spark: SparkSession, folder: str) -> str:
    """A folder as a URI; without a scheme it lies on the cluster's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/+", "file:///", uri)


def archived_pages(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in the session's shared folder and list the records read back: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and, for revisits, the page whose record has the payload (``refers_to``)."""
    folder = _with_file_system(spark, shared_dir(spark, "archives"))
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")  # a page without an id has none here either
    return read_archives(spark, folder, write_archives(spark, pages, folder, least_bytes)).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
