"""Web archives (WARC 1.0): writing pages with repeats as revisits, and a salvaging reader.

The reader checks every record: its version line, its header, its length and,
where given, its payload digest.  When a check fails it looks for the next
place where a record can begin, a gzip member or a version line, goes on from
there and reports the bytes in between as quarantined.
"""

from __future__ import annotations

import base64
import dataclasses
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.blocks import sized_for_join
from fundlens.session import fresh_dir, written

_VERSION = re.compile(rb"WARC/\d\.\d\r\n")
_FOLD = re.compile(rb"\r\n[ \t]+")  # a header line goes on where the next one is indented
_START = re.compile(rb"WARC/\d\.\d\r\n|\x1f\x8b\x08")
_GZIP = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_EPOCH = "1970-01-01T00:00:00Z"


@dataclasses.dataclass
class Record:
    """One record, or a quarantined gap (then `fields` is None and `error` says why)."""

    offset: int
    length: int
    fields: dict[str, str] | None
    payload: bytes = b""
    error: str | None = None


def _sha1_texts(payload: bytes) -> tuple[str, str]:
    """The SHA-1 of a payload in both usual spellings, lower-cased."""
    sha1 = hashlib.sha1(payload)
    return sha1.hexdigest(), base64.b32encode(sha1.digest()).decode().lower()


def _parse(data: bytes, start: int) -> tuple[Record, int]:
    """The record at `start` and where it ends; ValueError if there is none that holds."""
    version = _VERSION.match(data, start)
    if not version:
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", version.end() - 2)
    if head_end < 0:
        raise ValueError("unfinished header")
    fields = {}
    head = _FOLD.sub(b" ", data[version.end() : head_end])
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("malformed header line")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload = data[begin:end]
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit" and digest.startswith("sha1:"):
        covered = [payload]
        if fields.get("content-type", "").lower().startswith("application/http"):
            covered.append(payload.partition(b"\r\n\r\n")[2])  # crawlers leave the HTTP header out
        if not any(digest[5:].lower() in _sha1_texts(part) for part in covered):
            raise ValueError("payload digest differs")
    return Record(start, end + 4 - start, fields, payload), end + 4


def _unpack(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int]:
    """Content of the gzip member at `at`, and where it ends."""
    unpacker, content = zlib.decompressobj(31), []
    while not unpacker.eof:
        if at >= len(data):
            raise ValueError("unfinished gzip member")
        content.append(unpacker.decompress(data[at : at + step]))
        at += step
    return b"".join(content), min(at, len(data)) - len(unpacker.unused_data)


def read_records(data: bytes, members: bool = True) -> Iterator[Record]:
    """All records and quarantined gaps of one archive, plain, with gzip members, or mixed.

    Offsets count bytes of the archive as stored; all records of a gzip member
    have the member's.  `members` says whether gzip members are looked for.
    """
    at = 0
    while at < len(data):
        try:
            if members and data.startswith(_GZIP, at):
                content, end = _unpack(data, at)
                records = [dataclasses.replace(r, offset=at, length=end - at) for r in read_records(content, members=False)]
            else:
                record, end = _parse(data, at)
                records = [record]
        except (zlib.error, ValueError) as error:
            following = (_START if members else _VERSION).search(data, at + 1)
            end = following.start() if following else len(data)
            records = [Record(at, end - at, None, error=str(error))]
        yield from records
        at = end


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Pages with their payload, its digest and, for repeats of a large payload, the page that holds it.

    The pages themselves are not shuffled by payload: only digests are
    grouped, combined before they move, so a page with very many copies is no
    burden; of equal payloads the largest page_id keeps the content.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    originals = pages.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeated = written(originals.where("n > 1").select("digest", "original"), "repeated-payloads")
    return pages.join(sized_for_join(repeated), "digest", "left")


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000, records_per_file: int = 2000) -> None:
    """Write one record per page as plain WARC files of at most `records_per_file` records.

    `pages` has page_id, url and html; a null html is an empty payload and
    other columns are ignored.  Payloads of `revisit_bytes` and more are
    stored once; the other pages with the same payload refer to that record.
    """
    pages = _with_originals(pages, revisit_bytes)
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    block = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    one_line = lambda c: F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"[\r\n]", " ")
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {_EPOCH}\r\nWARC-Target-URI: "), one_line(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nPayload-Length: "), F.col("size").cast("string"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), record_id(F.col("original")))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string")
    # The text writer stores the bytes as they are and adds the last line feed.
    pages.select(record.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every quarantined gap of the archives under `path`.

    Columns: file, offset, length, record_type, record_id, url, refers_to,
    payload_digest (hex SHA-1), payload_length, payload, error.  For a gap
    only the first three and error are set; for a revisit the digest and
    length are those of the page it stands for.  Each archive is read by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for r in read_records(content.as_py()):
                    f = r.fields or {}
                    digest, length = None, None
                    if r.fields is not None:
                        digest, length = hashlib.sha1(r.payload).hexdigest(), len(r.payload)
                        if f.get("warc-type") == "revisit":
                            digest, length = f.get("warc-payload-digest", "").rpartition(":")[2], int(f.get("payload-length", 0))
                    rows.append((file.as_py(), r.offset, r.length, f.get("warc-type"), f.get("warc-record-id"), f.get("warc-target-uri"),
                                 f.get("warc-refers-to"), digest, length, r.payload if r.fields is not None else None, r.error))
                    size += len(r.payload)
                    if size > 1 << 24:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, _COLUMNS)


_COLUMNS = (
    "file string, offset long, length long, record_type string, record_id string, url string, refers_to string,"
    " payload_digest string, payload_length long, payload binary, error string"
)
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [c.split() for c in _COLUMNS.split(",")]
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, _TYPES[kind]) for v, (_, kind) in zip(values, columns)], [name for name, _ in columns])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record holds."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        page(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"), "error",
    )
