"""Web archives compressed record by record with a shared Zstandard dictionary.

Each task writes one archive after another, none larger than a set size. It builds a
dictionary from an archive's first records, puts it into a leading skippable frame, and compresses every record into a frame of
its own, so single records can be read while small ones still profit from what
all have in common. Spark's text writer puts the frames into files; the line
separator it needs is an empty skippable frame, which readers pass over. So archives
go to any storage that Spark writes to, and a lost task leaves no half-written file.

Payloads met before are stored once: later pages refer to the first with a
``revisit`` record.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.text import read_corpus
from quarterbook.session import run_dir, ship_package

# Magic numbers of skippable frames: the dictionary's, and the one between records.
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = "P*M\x18\0\0\0\0"
# Records that a dictionary is built from, in bytes, and the dictionary's size.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
BATCH_BYTES = 1 << 20
# Batches of frames in one archive: about as many megabytes, plus what single records exceed.
ARCHIVE_BATCHES = 128
MIN_REVISIT_BYTES = 100
RECORD_DATE = "1970-01-01T00:00:00Z"


def _header(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None).encode()


def _uri(url: str | None, page: int) -> str:
    """A target address that fits a header line."""
    if not url or not url.strip():
        return f"urn:page:{page}"
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url.strip())


def write_record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record. A revisit keeps the page's HTTP header, but not its payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    block = http if refers_to is not None else http + payload
    revisit = refers_to is not None
    head = _header(
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Target-URI", _uri(url, page)), ("WARC-Date", RECORD_DATE), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block)),
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The named header fields of a record, and its HTTP header and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "http": dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), "payload": payload}


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """Frames of one archive: the dictionary comes in front of the first record."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, [x[: 128 << 10] for x in sample])
    except zstandard.ZstdError:  # too few or too uniform records: their beginnings serve as a raw dictionary
        words = zstandard.ZstdCompressionDict(b"".join(x[:2048] for x in sample)[:DICTIONARY_BYTES],
                                              dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=6, dict_data=words, write_checksum=True)
    lead = struct.pack("<II", DICTIONARY_FRAME, len(words)) + words.as_bytes()
    for record in sample:
        yield lead + packer.compress(record)
        lead = b""
    sample.clear()
    for record in records:
        yield packer.compress(record)


def decompress_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    view, at, words = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME:
                content = bytes(view[at + 8 : at + 8 + size])
                words = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        unpacker = zstandard.ZstdDecompressor(dict_data=words).decompressobj() if words else zstandard.ZstdDecompressor().decompressobj()
        out, step = [], 256 << 10
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at : at + step]
            out.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(out)


def gathered(items: Iterable, size: Callable[[object], int]) -> Iterator[list]:
    """Lists of consecutive items that together just exceed ``BATCH_BYTES``."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += size(item)
        if total >= BATCH_BYTES:
            yield group
            group, total = [], 0
    if group:
        yield group


def archive_batches(records: Iterator[bytes], batches: int) -> Iterator[bytes]:
    """Frames joined to batches; every ``batches`` of them are an archive with a dictionary of its own."""
    for first in records:
        rest = chain([first], records)
        for joined in islice(gathered(compress_records(rest), len), batches):
            yield b"".join(joined)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` for every page (``page_id, url, html``).

    ``refers_to`` is the smallest page id with the same payload, for payloads of at
    least ``MIN_REVISIT_BYTES`` and pages with a larger id; else null. Null html is
    an empty payload. Repeated rows of the first page are all full records, and so are
    pages without an id, whose records have none either.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    firsts = (digests.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("last > first").select("digest", "first").checkpoint())
    whole = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    refers = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    return whole.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes :func:`mark_revisits` rows as archives to the folder ``path``."""
    ship_package(pages.sparkSession)
    in_archive = ARCHIVE_BATCHES

    def run(batches):
        rows = (row for batch in batches for part in range(0, batch.num_rows, 64) for row in batch.slice(part, 64).to_pylist())
        records = (write_record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"]) for r in rows)
        for frames in archive_batches(records, in_archive):
            yield pa.RecordBatch.from_arrays([pa.array([frames], pa.binary())], names=["frames"])

    (pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "frames binary")
     .select(F.col("frames").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", in_archive).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: type, ids, address, digest, length and payload.

    ``payload`` and the digest that is computed from it are null for revisits;
    ``payload_bytes`` is the length that the page's HTTP header states.
    """
    ship_package(spark)
    schema = ("record_id string, record_type string, target string, payload_digest string, refers_to string, "
              "payload_bytes long, payload binary")

    def row(record):
        read = read_record(record)
        fields = read["fields"]
        return {
            "record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"],
            "target": fields["WARC-Target-URI"], "payload_digest": fields["WARC-Payload-Digest"],
            "refers_to": fields.get("WARC-Refers-To"), "payload_bytes": int(read["http"]["Content-Length"]),
            "payload": read["payload"] if fields["WARC-Type"] == "response" else None,
        }

    def run(batches):
        for batch in batches:
            for archive in batch.column(0):
                for records in gathered(decompress_records(archive.as_py()), len):
                    yield pa.RecordBatch.from_pylist([row(r) for r in records], schema=out)

    out = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target", pa.string()),
                     ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Query: all pages written to archives and read back, with a check of each payload's digest."""
    path = run_dir(spark, "archives")
    write_archives(mark_revisits(read_corpus(spark, folder, "pages")), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    read = read_archives(spark, path)
    stored = F.substring_index("payload_digest", ":", -1)
    true = F.when(F.col("payload").isNull(), stored).otherwise(F.sha2("payload", 256))
    return read.select(page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
                       true.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
