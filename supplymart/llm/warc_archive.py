"""Web archives with dictionary-compressed records, one Zstandard frame each.

An archive file starts with a skippable frame that holds the compression
dictionary, built from a sample of the records; every record follows as a
frame of its own, so readers can jump to any of them.  Files are written by
Spark's own text writer, with an empty skippable frame as the line separator:
they reach any file system Spark knows, and a lost task leaves no half file.
A task begins a new file, with the dictionary in front, after a set number of
portions of records, so files stay small enough to be read as one value.

A page whose payload was seen before becomes a revisit record that refers to
the page with the smallest id.  Defined results: a null payload is empty; a
null address is replaced by the record's own id; rows that repeat the smallest
id of a payload are all responses; an empty table gives no records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.session import job_space

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame (magic 0x184D2A50, length 0); all of its bytes are ASCII.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 112_640
SAMPLE_PAGES = 1_000
SAMPLE_CHARS = 32_768
PORTION_BYTES = 1 << 20  # a compressed record above this size is a portion of its own
PORTIONS_PER_FILE = 64
RECORD_ID = "<urn:x-page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that keeps only the response's headers."""
    record_id = RECORD_ID.format(page_id)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else record_id[1:-1],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_fields(stream) -> dict[str, str] | None:
    """The next header block of a stream; None at its end."""
    first = stream.readline()
    if not first:
        return None
    fields = {"": first.decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or the samples' own end where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def sample_dictionary(pages: DataFrame, date: str) -> bytes:
    """The dictionary for all archives, from at most ``SAMPLE_PAGES`` pages chosen by hashed id."""
    chosen = pages.select(F.col("page_id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PAGES)
    sample = (
        pages.join(F.broadcast(chosen), pages["page_id"] == chosen["id"])
        .select("page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_CHARS).alias("html")).collect()
    )
    return train_dictionary([warc_record(r["page_id"], r["url"], r["html"].encode(), date, None) for r in sorted(sample, key=str)])


def portions(records: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Records joined by the separator into portions of at most ``size`` bytes, or of one longer record."""
    waiting, n_bytes = [], 0
    for record in records:
        added = len(record) + len(SEPARATOR)
        if waiting and n_bytes + added > size:
            yield SEPARATOR.encode().join(waiting)
            waiting, n_bytes = [], 0
        waiting.append(record)
        n_bytes += added
    if waiting:
        yield SEPARATOR.encode().join(waiting)


def write_archives(pages: DataFrame, path: str, captured: dt.datetime | None = None, portion_bytes: int = PORTION_BYTES) -> None:
    """Writes ``pages`` (page_id, url, html) into ``path``, in archive files of at most ``PORTIONS_PER_FILE`` portions."""
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html")
    dictionary = sample_dictionary(pages, date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("page_id", "url", "html", "first_id"))))
        records = (
            compressor.compress(warc_record(page, url, (html or "").encode(), date, None if page == first else first))
            for page, url, html, first in rows
        )
        for place, portion in enumerate(portions(records, portion_bytes)):
            frame = portion if place % PORTIONS_PER_FILE else lead + portion
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    digest = F.sha1(F.coalesce("html", F.lit("")))
    # The first page of each payload is found by grouping, then joined: Spark can split a payload with very many copies.
    firsts = pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first_id"))
    archived = pages.withColumn("digest", digest).join(firsts, "digest")
    written = archived.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write
    written.option("lineSep", SEPARATOR).option("maxRecordsPerFile", PORTIONS_PER_FILE).text(path)


def archive_records(content: bytes) -> Iterator[tuple]:
    """``RECORD_SCHEMA`` of every record of an archive; payloads are checked against their digests."""
    if not content:
        return
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    view = memoryview(content)
    shared = zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size])) if size else None
    reader = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(view[8 + size :], read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 16)
    number = lambda record_id: int(record_id.rpartition(":")[2].rstrip(">"))
    while fields := read_fields(stream):
        http = read_fields(stream)
        length = int(http["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and payload_digest(stream.read(length)) != digest:
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        stream.read(4)
        yield (number(fields["warc-record-id"]), length, digest, fields["warc-type"],
               number(fields["warc-refers-to"]) if revisit else None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder (``RECORD_SCHEMA``)."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                if rows := list(archive_records(content.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def run_warc_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every page and lists the records read back from the archives."""
    path = job_space(spark, "warc")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_archives(spark, path)
