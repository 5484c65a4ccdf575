"""Web archives of Zstandard frames: one file a partition, one frame a record.

A file starts with a skippable frame that holds the compression dictionary.  Pages with
equal payloads are stored once; the others are revisit records that name it.  The reader
needs nothing but the file, and checks every header, length and digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.samples import bounded_sample
from repopulse.llm.storage import limit_text_batches, shared_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_PAGES, DICTIONARY_BYTES = 500, 64 << 10
#: Payloads of at least this many bytes are stored once and revisited by their copies.
REVISIT_FROM = 0
_CHUNK = 1 << 20
_BATCH = 1_000
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded frame of (html); empty if the pages hold too little."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [html.encode() for batch in batches for html in batch.column(0).to_pylist() if html]
        try:
            content = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            content = b""
        yield pa.RecordBatch.from_pydict({"dictionary": [content]})

    return bytes(pages.select("html").repartition(1).mapInArrow(train, "dictionary binary").first().dictionary)


def _one_line(value: object) -> str:
    return "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in str(value))


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One archive record: an HTTP response, or a revisit whose HTTP header alone tells the length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
              "WARC-Target-URI": url, "WARC-Page-ID": page_id, "WARC-Refers-To-Page-ID": refers_to if revisit else None,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(block)}
    lines = [f"{name}: {_one_line(value)}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes, first: str) -> tuple[dict[str, str], bytes]:
    head, blank, rest = block.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not blank or not version.startswith(first):
        raise ValueError(f"not a {first} header: {version[:80]!r}")
    return dict(line.split(": ", 1) for line in lines), rest


def parse_record(record: bytes) -> dict:
    """The fields of RECORD of one record; ValueError if a header, length or digest is wrong."""
    fields, rest = _headers(record, "WARC/1.")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes where its header says {length}")
    http, payload = _headers(rest[:length], "HTTP/1.")
    revisit, size = fields["WARC-Type"] == "revisit", int(http["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {len(payload)} bytes does not match its length or digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("WARC-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To-Page-ID"), "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload}


def read_frames(file, chunk: int = _CHUNK) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary of its leading frame."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    content = file.read(size)
    known = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
    rest = file.read(chunk)
    while rest:
        frame, parts = zstandard.ZstdDecompressor(**known).decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else file.read(chunk)
        yield b"".join(parts)
        rest = rest or file.read(chunk)


def _location(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it; ``file:/x`` has a single slash there."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def write_archives(pages: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """Write (page_id, url, html, refers_to, revisit) rows as archives; return the fixed list of their paths.

    A task that is run again writes a file of its own; only files of finished tasks are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _location(folder)
        files.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.zst"
        known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, **known)
        with files.open_output_stream(f"{root}/{name}") as file:
            file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for at in range(0, batch.num_rows, _BATCH):
                    for row in batch.slice(at, _BATCH).to_pylist():
                        file.write(compressor.compress(format_record(
                            row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], row["revisit"], date)))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return stored(pages.select("page_id", "url", "html", "refers_to", "revisit").mapInArrow(write, "path string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives in a frame of (path), checked, with the columns of RECORD."""
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            files, name = _location(path)
            with files.open_input_stream(name) as file:
                rows = []
                for record in map(parse_record, read_frames(file)):
                    rows.append(record)
                    if len(rows) == _BATCH:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kind)

    return paths.repartition(paths.count() or 1, "path").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM) -> DataFrame:
    """Archive (page_id, url, html) pages in a shared folder and return the paths of the archives.

    A null html is an empty payload.  Of equal payloads of at least ``revisit_from`` bytes the
    one with the smallest page_id (null last) is stored; of fully repeated rows, one is.
    """
    limit_text_batches()
    html = F.coalesce("html", F.lit(""))
    rows = stored(pages.select("page_id", "url", html.alias("html"), F.monotonically_increasing_id().alias("row_id"),
                               F.sha1(html).alias("digest"), F.octet_length(html).alias("size")), "pages")
    first = rows.where(F.col("size") >= revisit_from).groupBy("digest", "size").agg(
        F.min(F.struct(F.col("page_id").isNull(), "page_id", "row_id")).alias("first"), F.count("*").alias("n"))
    copied = first.where("n > 1").select("digest", "size", F.col("first.page_id").alias("refers_to"), F.col("first.row_id").alias("kept"))
    marked = rows.join(copied, ["digest", "size"], "left")
    revisit = F.coalesce(F.col("row_id") != F.col("kept"), F.lit(False))
    dictionary = train_dictionary(bounded_sample(pages.select("page_id", "html"), "page_id", DICTIONARY_PAGES))
    return write_archives(marked.withColumn("revisit", revisit), folder, dictionary)


def page_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and describe every record as read back from the archives."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    records = read_archives(archive_pages(pages, shared_folder(spark, "warc")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
