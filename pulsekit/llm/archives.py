"""WARC archives of web pages: writing, normalising and reading back.

Spark's text writer compresses each output file as one gzip stream, so a record
in such an archive can only be reached by inflating all that stands before it.
``normalise`` inflates every archive once, rewrites each record as a gzip
member of its own, and writes an offset index beside it, so that any record can
be read alone.

Pages with equal payloads of at least ``MIN_SHARED`` bytes are stored once: the
one with the smallest ``page_id`` is a response, the others are revisits that
refer to it.  Shorter payloads are always stored.  A null payload is empty; a
null ``page_id`` counts as larger than any other; rows that repeat both id and
payload are all responses.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import materialize

MIN_SHARED = 100
_GZIP = 31
_CHUNK = 1 << 20
INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, given as a URI or a plain local path."""
    return fs.FileSystem.from_uri(path) if urlsplit(path).scheme else (fs.LocalFileSystem(), path)


def records(pages: DataFrame) -> DataFrame:
    """One WARC record per page, as text without the blank lines that end it."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"),
                         F.octet_length(html).alias("size"))
    first = pages.where(F.col("size") >= MIN_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pages = pages.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    identity = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), identity("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")), F.concat(F.lit("Payload-Length: "), F.col("size")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), identity("first"))), F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    return pages.withColumn("block", block).select(F.concat(header, F.lit("\r\n\r\n"), F.col("block")).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages' records to new archives under ``path``, each one gzip stream."""
    records(pages).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse(data: bytes | bytearray) -> tuple[dict[str, str], int, int]:
    """The header fields of the record that ``data`` starts with, and where its block begins and ends."""
    start = data.index(b"\r\n\r\n") + 4
    fields = dict(line.split(": ", 1) for line in bytes(data[:start]).decode().split("\r\n")[1:] if line)
    return fields, start, start + int(fields["Content-Length"])


def _inflated(content: bytes) -> Iterator[bytes]:
    """The records of a gzip file, whether it is one stream or many members, held one at a time."""
    inflater, pending, at = zlib.decompressobj(_GZIP), bytearray(), 0
    size = None
    while True:
        while size is None and b"\r\n\r\n" in pending or size is not None and len(pending) >= size:
            if size is None:
                size = parse(pending)[2] + 4
            else:
                yield bytes(pending[:size])
                del pending[:size]
                size = None
        if inflater.eof:
            at -= len(inflater.unused_data)
            inflater = zlib.decompressobj(_GZIP)
        if at >= len(content):
            return
        pending += inflater.decompress(content[at:at + _CHUNK])
        at += _CHUNK if at + _CHUNK < len(content) else len(content) - at


def normalise(archives: DataFrame, path: str) -> DataFrame:
    """Rewrite archives (rows of Spark's ``binaryFile`` reader) with one gzip member per record.

    Each task writes ``part-<task>-<attempt>.warc.gz`` under ``path`` and its
    offset index with the suffix ``.idx``.  The returned index names the files
    of the attempts that succeeded; a file that a lost executor left behind is
    never named.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, folder = _file(path)
        system.create_dir(folder)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        rows, offset = [], 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for content in batch.column("content"):
                    for record in _inflated(content.as_py()):
                        packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        fields = parse(record)[0]
                        rows.append((name, offset, len(member), fields["WARC-Record-ID"], fields["WARC-Type"]))
                        offset += len(member)
        with system.open_output_stream(f"{folder}/{name}.idx", compression=None) as out:
            out.write("".join("\t".join(map(str, row[1:])) + "\n" for row in rows).encode())
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()])],
                                         names=["archive", "offset", "length", "record_id", "record_type"])

    return archives.select("content").mapInArrow(rewrite, INDEX)


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The records that ``index`` names, each read at its own offset under ``path``."""
    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _file(path)
        opened, stream = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.select(["archive", "offset", "length"]).to_pylist():
                if row["archive"] != opened:
                    opened, stream = row["archive"], system.open_input_file(f"{folder}/{row['archive']}")
                record = zlib.decompress(stream.read_at(row["length"], row["offset"]), _GZIP)
                fields, start, end = parse(record)
                payload = record[record.index(b"\r\n\r\n", start) + 4:end] if fields["WARC-Type"] == "response" else None
                rows.append({"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                             "refers_to": page(fields.get("WARC-Refers-To")), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                             "payload_bytes": int(fields["Payload-Length"]), "payload": payload})
                size += len(record)
                if size > _CHUNK * 8:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_TYPES)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_TYPES)

    return index.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


_RECORD_TYPES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` under the new folder ``path``, normalise the archives, and list what is read back.

    Size and digest of a response are taken from the payload as read, those of a revisit from its record.
    """
    write_archives(pages, f"{path}/written")
    written = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{path}/written")
    index = materialize(normalise(written, f"{path}/normalised"))
    payload = F.col("payload")
    return read_records(index, f"{path}/normalised").select(
        "page_id", F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
