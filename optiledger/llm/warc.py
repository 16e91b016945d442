"""Web archives: pages as WARC records in Zstandard files, written and read back.

Each file starts with a skippable frame that holds a dictionary trained on its
own first payloads, followed by one Zstandard frame per record. Of pages with
equal payloads, of ``min_revisit_bytes`` at least, the one with the largest
page id is a ``response``; the others are ``revisit`` records, which keep the
HTTP header and refer to it. Rows that repeat that page are responses too.

Files go through Arrow's file systems, so any folder that the executors share
will do. A task writes under a name of its own and renames the finished file,
so a task that runs again replaces its file as a whole.

A null html is an empty payload, a null url is written as about:blank, and a
page with a null id is never referred to.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage, new_folder

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
READ_BYTES = 1 << 20
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


class CorruptArchive(ValueError):
    """An archive breaks off, or a record's header, lengths or digest are wrong."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One whole WARC record, with the closing blank lines."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if refers_to is not None else http + payload
    target = urllib.parse.quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    out = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise CorruptArchive(f"not a header line: {line[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def _page(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def parse_record(record: bytes) -> tuple:
    """Validate one record and give its fields in the order of ``RECORD``."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not blank or not version.startswith(b"WARC/1."):
        raise CorruptArchive("no WARC header")
    headers = _headers(lines)
    try:
        kind, length = headers["warc-type"], int(headers["content-length"])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        page_id, url = _page(headers["warc-record-id"]), urllib.parse.unquote(headers["warc-target-uri"])
        refers_to = _page(headers["warc-refers-to"]) if kind == "revisit" else None
    except (KeyError, ValueError) as error:
        raise CorruptArchive(f"missing or malformed header: {error}") from error
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise CorruptArchive(f"page {page_id}: the block is not {length} bytes long")
    http, blank, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http.split(b"\r\n")[1:]).get("content-length", -1))
    if not blank or kind == "response" and (size != len(payload) or payload_digest(payload) != digest):
        raise CorruptArchive(f"page {page_id}: the payload differs from its length or digest")
    return page_id, url, kind, refers_to, size, digest, payload if kind == "response" else None


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few samples to learn from
        return None


def write_frames(stream, records: Iterator[bytes]) -> int:
    """Write the dictionary frame and one frame per record; the number of records."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = _train(first)
    if dictionary is not None:
        content = dictionary.as_bytes()
        stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    count = 0
    for part in (first, records):
        for record in part:
            stream.write(compressor.compress(record))
            count += 1
    return count


def read_frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, one at a time."""
    data = stream.read(READ_BYTES)
    dictionary = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        end = 8 + struct.unpack("<I", data[4:8])[0]
        while len(data) < end:
            more = stream.read(READ_BYTES)
            if not more:
                raise CorruptArchive("the dictionary frame breaks off")
            data += more
        dictionary = zstandard.ZstdCompressionDict(data[8:end])
        data = data[end:]
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        try:
            parts.append(frame.decompress(data))
            while not frame.eof:
                data = stream.read(READ_BYTES)
                if not data:
                    raise CorruptArchive("the last frame breaks off")
                parts.append(frame.decompress(data))
        except zstandard.ZstdError as error:
            raise CorruptArchive(str(error)) from error
        data = frame.unused_data
        yield b"".join(parts)


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path) if ":" in path else (pyarrow.fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one archive per partition into ``folder``; its ``path`` and ``records``."""
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        html.alias("payload")).withColumn("digest", F.sha1("payload"))
    responses = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("response"))
    earlier = F.col("page_id").isNull() | (F.col("page_id") < F.col("response"))
    marked = rows.join(responses, "digest", "left").select(
        "page_id", "url", "payload", F.when(earlier, F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        start = next(rows, None)
        if start is None:
            return
        name = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.zst"
        files, path = _file_system(name)
        own = f"{path}.{uuid.uuid4().hex}"
        with files.open_output_stream(own, compression=None) as stream:
            count = write_frames(stream, (build_record(i, url, html, to, date)
                                          for part in ([start], rows) for i, url, html, to in part))
        files.move(own, path)
        yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    return cut_lineage(marked.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The validated records of the archives whose ``path`` is given, columns as in ``RECORD``."""
    ship_package(archives.sparkSession)
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                files, path = _file_system(name)
                rows, size = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for record in read_frames(stream):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 16 * READ_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of a folder in shared storage and describe the records read back."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
