"""Web archives: converts legacy ARC files to WARC files, and reads WARC files.

An ARC file begins with a block that names its version. Each record is a line of fields, which
the version defines, and as many bytes as the line declares. The converter gives each record what
WARC asks for beyond that: an identifier, a timestamp, a type and a digest of its payload. Of
records with the same payload, one keeps it as a response, and the others become revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The fields of an ARC record's first line, by the version of the file.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads of fewer bytes are kept in every record, since a revisit would save nothing.
LEAST_REVISITED = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload that a task hands on at once.
_BATCH = 8 << 20

_CAPTURE = {
    "file": "string",
    "offset": "long",
    "kind": "string",
    "url": "string",
    "ip": "string",
    "date": "string",
    "content_type": "string",
    "truncated": "boolean",
    "header": "binary",
    "payload": "binary",
    "payload_bytes": "long",
    "sha1": "string",
    "sha256": "string",
}
_RECORD = {
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "date": "string",
    "refers_to_id": "string",
    "header": "binary",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}


def _opened(content: pa.BinaryScalar) -> BinaryIO:
    """The bytes of a file, unpacked while they are read if they are a gzip file."""
    raw = io.BufferedReader(pa.BufferReader(content.as_buffer()))
    return gzip.GzipFile(fileobj=raw) if content.as_buffer()[:2] == b"\x1f\x8b" else raw


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """A response's header, with the blank line that ends it, and its payload.

    A block without a status line is all payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [at + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    return (block[: min(ends)], block[min(ends) :]) if ends else (block, b"")


def arc_records(file: BinaryIO) -> Iterator[dict]:
    """The records of an ARC file, its version block first, without holding more than one.

    Lines between records that don't have the version's fields are skipped. A record that the
    file's end cuts short has what is left of it.
    """
    fields, read = ARC_FIELDS[1], 0
    while line := file.readline():
        begin, read = read, read + len(line)
        # A url may hold spaces; the other fields don't.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if len(values) < len(fields) or not (values[-1].isascii() and values[-1].isdigit()):
            continue
        record = dict(zip(fields, values, strict=True))
        length = int(record["length"])
        block = file.read(length)
        read += len(block)
        is_start = record["url"].startswith("filedesc:")
        if is_start:
            version = block.split(b" ", 1)[0]
            fields = ARC_FIELDS.get(int(version) if version.isdigit() else 1, ARC_FIELDS[1])
        header, payload = (b"", block) if is_start else _http_parts(block)
        kind = "warcinfo" if is_start else "response" if header else "resource"
        yield record | {"offset": begin, "kind": kind, "header": header, "payload": payload, "truncated": len(block) < length}


def _batched(rows: Iterator[dict], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches with a bounded number of payload bytes, one row at least."""
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in columns.items()])
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row.get("payload") or b"") + 1000
        if size > _BATCH:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, size = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema)


def _read(spark: SparkSession, path: str, parsed, columns: dict[str, str]) -> DataFrame:
    """The rows that ``parsed`` finds in each file under ``path``, one file after the other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((path.as_py(), content) for batch in batches for path, content in zip(batch.column("path"), batch.column("content"), strict=True))
        yield from _batched((row for name, content in files for row in parsed(name, _opened(content))), columns)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(rows, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ARC files under ``path``, plain or packed with gzip.

    A file is read by one task, record by record. Without ``payloads``, that column is null, for
    work that needs sizes and digests alone.

    Columns: file, offset (of the unpacked bytes), kind (warcinfo, response or resource), url, ip,
    date (14 digits), content_type, truncated, header (of the HTTP response), payload,
    payload_bytes, sha1 and sha256 (of the payload).
    """

    def parsed(name: str, file: BinaryIO) -> Iterator[dict]:
        for record in arc_records(file):
            payload = record["payload"]
            digests = {"sha1": hashlib.sha1(payload).hexdigest(), "sha256": hashlib.sha256(payload).hexdigest()}
            known = {"file": name, "payload_bytes": len(payload), "payload": payload if payloads else None}
            yield {c: v for c, v in (record | digests | known).items() if c in _CAPTURE}

    return _read(spark, path, parsed, _CAPTURE)


def _record_id() -> Column:
    """An identifier that another conversion of the same archive gives again."""
    digest = F.md5(F.concat_ws("\n", F.substring_index("file", "/", -1), "offset", "url", "date", "sha1"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _warc_date() -> Column:
    """A 14-digit date as WARC writes it; missing digits are those of the period's start."""
    digits = F.concat(F.col("date"), F.substring(F.lit("00000101000000"), F.char_length("date") + 1, F.lit(14)))
    return F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")


def revisits(captures: DataFrame, rank: Column, least_bytes: int = LEAST_REVISITED) -> DataFrame:
    """Which records repeat another one's payload: (file, offset, same), ``same`` being the other.

    Of equal payloads, the record with the highest ``rank`` keeps it; a null is the lowest, and
    the place in the archives decides ties.
    """
    narrow = captures.where((F.col("kind") == "response") & (F.col("payload_bytes") >= least_bytes))
    narrow = narrow.select("sha256", "file", "offset", F.struct(rank.alias("rank"), "file", "offset", "record_id", "url", "date").alias("same"))
    groups = narrow.groupBy("sha256").agg(F.max("same").alias("kept"), F.count("*").alias("_n")).where("_n > 1")
    others = narrow.join(groups, "sha256").where("same.file <> kept.file or same.offset <> kept.offset")
    return others.select("file", "offset", F.col("kept").alias("same"))


def _field(name: str, value: Column) -> Column:
    """A line of a WARC header; none if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None) -> None:
    """Writes the records of all ARC files under ``arc_path`` as WARC files under ``warc_path``.

    ``rank`` is a column over those of read_arc and says which of several equal payloads is kept
    whole; without it, the latest capture's is. An archive's version block becomes a warcinfo
    record, which its records name. The files are packed with gzip.
    """
    narrow = read_arc(spark, arc_path, payloads=False).withColumn("record_id", _record_id())
    repeated = revisits(narrow, F.col("date") if rank is None else rank)
    records = read_arc(spark, arc_path).withColumn("record_id", _record_id()).join(repeated, ["file", "offset"], "left")
    is_revisit = F.col("same").isNotNull()
    block = F.concat("header", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(is_revisit, "revisit").otherwise(F.col("kind"))
    content = F.when(F.col("kind") == "warcinfo", "application/warc-fields").when(F.col("kind") == "response", "application/http; msgtype=response")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", _warc_date()),
        _field("WARC-Filename", F.when(F.col("kind") == "warcinfo", F.substring_index("file", "/", -1))),
        _field("WARC-Target-URI", F.when(F.col("kind") != "warcinfo", F.col("url"))),
        _field("WARC-IP-Address", F.when(F.col("kind") != "warcinfo", F.col("ip"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.col("same.record_id")),
        _field("WARC-Refers-To-Target-URI", F.col("same.url")),
        _field("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        _field("Content-Type", F.coalesce(content, "content_type")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Spark's text files hold any bytes, each row followed by the separator, which ends a record.
    rows = records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, with names in lower case, and the block of each record of a WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields.get("content-length", 0)))


def _hex_digest(labelled: str | None) -> str | None:
    """The SHA-1 digest of a WARC header in hexadecimal digits, which others write in base 32."""
    value = (labelled or "").partition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower() or None


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files under ``path``, plain or packed with gzip.

    Columns: record_id, record_type, url, date, refers_to_id, header (of the HTTP response),
    payload, payload_bytes, payload_digest (SHA-1). A revisit has no payload and no size, and
    the digest that its header names; other records' digests are those of the bytes read.
    """

    def parsed(name: str, file: BinaryIO) -> Iterator[dict]:
        for fields, block in warc_records(file):
            kind = fields.get("warc-type")
            header, payload = _http_parts(block) if kind in ("response", "revisit") else (b"", block)
            row = {"record_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri")}
            row |= {"date": fields.get("warc-date"), "refers_to_id": fields.get("warc-refers-to"), "header": header}
            if kind == "revisit":
                yield row | {"payload_digest": _hex_digest(fields.get("warc-payload-digest"))}
            else:
                yield row | {"payload": payload if payloads else None, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}

    return _read(spark, path, parsed, _RECORD)
