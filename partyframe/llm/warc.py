"""WARC archives: writing, normalising and reading by index.

Archives often come as one gzip stream for the whole file, from which no record
can be read without all before it. The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and beside the archive an index
of where each begins.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.llm.batches import text_slices
from partyframe.llm.storage import filesystem, materialise

CHUNK = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS
_PATHS = pa.schema([("path", pa.string())])


def page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without the payload if ``refers_to`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(record: bytes) -> dict[str, str]:
    """The header fields of a record, by lower-case name."""
    lines = record[: record.index(b"\r\n\r\n")].decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def inflate(data: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, in pieces of bounded size."""
    gz, rest = zlib.decompressobj(_GZIP), b""
    while chunk := rest or data.read(CHUNK):
        yield gz.decompress(chunk, CHUNK)
        rest = gz.unconsumed_tail or gz.unused_data
        if gz.eof:
            gz = zlib.decompressobj(_GZIP)


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The whole records of an inflated archive, one at a time."""
    held = bytearray()
    need = None
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(headers(bytes(held[: end + 4]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends within a record")


def first_copies(pages: DataFrame, page: str, html: str, least_bytes: int) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page id with the same payload, or null for that page itself.

    A null payload is empty. Payloads under ``least_bytes`` refer to none, and nor
    do those whose copies all lack an id. A page without an id refers to a copy that has one.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.withColumn("digest", F.concat_ws(":", F.sha1(payload), F.length(payload)))
    first = rows.where(F.length(payload) >= least_bytes).groupBy("digest").agg(F.min(page).alias("first"))
    other = F.when(~F.col("first").eqNullSafe(F.col(page)), F.col("first"))
    return rows.join(first, "digest", "left").withColumn("refers_to", other).drop("digest", "first")


def write_archives(spark: SparkSession, pages: DataFrame, page: str, url: str, html: str, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write every page to archives under ``folder``, each one gzip stream; equal payloads are kept once. Returns the paths of finished archives."""
    rows = first_copies(pages.select(F.col(page).cast("long").alias("page"), F.col(url).alias("url"), F.col(html).alias("html")), "page", "html", least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for part in text_slices(batch, "html"):
                if out is None:
                    files, root = filesystem(folder)
                    files.create_dir(root, recursive=True)
                    name, gz = f"pages-{uuid.uuid4().hex}.warc.gz", zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                for row in part.to_pylist():
                    out.write(gz.compress(page_record(row["page"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)))
        if out is not None:
            out.write(gz.flush())
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}"}], _PATHS)

    return materialise(spark, rows.select("page", "url", "html", "refers_to").mapInArrow(write, "path string"), "archives")


def _each_path(paths: DataFrame) -> DataFrame:
    return paths.repartition(max(1, paths.count()))


def normalise_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Rewrite archives (path) with a gzip member for every record, and an index (offset and length by line) beside each. Returns the new paths.

    Takes archives of any members. One that ends within a record stops the job.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, at = filesystem(path)
                new = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex}.members.warc.gz"
                to, offset = filesystem(new)[1], 0
                with files.open_input_stream(at, compression=None) as data, files.open_output_stream(to, compression=None) as out, files.open_output_stream(f"{to}.index", compression=None) as index:
                    for record in records(inflate(data)):
                        gz = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = gz.compress(record) + gz.flush()
                        out.write(member)
                        index.write(f"{offset} {len(member)}\n".encode())
                        offset += len(member)
                yield pa.RecordBatch.from_pylist([{"path": new}], _PATHS)

    return materialise(spark, _each_path(archives).mapInArrow(rewrite, "path string"), "normalised-archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each read by its place in the index: (page, url, payload_bytes, payload_digest, record_type, refers_to, payload)."""
    schema = pa.schema([("page", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, at = filesystem(path)
                with files.open_input_stream(f"{at}.index", compression=None) as index:
                    places = [tuple(map(int, line.split())) for line in index.read().splitlines()]
                rows, held = [], 0
                with files.open_input_file(at) as data:
                    for offset, length in places:
                        data.seek(offset)
                        record = zlib.decompress(data.read(length), _GZIP)
                        head = headers(record)
                        http, _, payload = record[record.index(b"\r\n\r\n") + 4 : -4].partition(b"\r\n\r\n")
                        size = headers(http + b"\r\n\r\n")["content-length"]
                        revisit = head["warc-type"] == "revisit"
                        rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"), int(size), head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"], number(head.get("warc-refers-to")), None if revisit else payload))
                        held += len(payload)
                        if held > CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    columns = "page long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return _each_path(archives).mapInArrow(read, columns)
