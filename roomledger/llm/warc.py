"""WARC records as DataFrame rows, with distributed reading and writing of standard ``.warc.gz`` files.

A record has two binary columns: ``header``, which includes the HTTP header if there is one, and
``payload``. Concatenating them and appending two CRLFs gives the record's exact bytes.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    split,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from roomledger.llm.batches import iter_group_streams
from roomledger.llm.columns import let, null_to_empty
from roomledger.llm.steps import transient_shuffles, use_small_batches
from roomledger.runtime.folders import Folder

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
# The WARC 1.1 profile of a revisit record whose payload equals that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BATCH_BYTES = 2**22
FILE_BYTES = 2**25
# Spark rolls output files by row count, so records are grouped into chunks of about equal size, one per row.
CHUNKS_PER_FILE = 32

_RECORD_SCHEMA = pa.schema({"header": pa.binary(), "payload": pa.binary()})
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_BLOCK = re.compile(rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE)


def _warc_fields() -> Column:
    return substring_index(col("header").cast("string"), 2 * CRLF, 1)


def get_header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    return get(
        regexp_extract_all(_warc_fields(), lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)"), 1),
        0,
    )


def sha1_base32(payload: Column | str) -> Column:
    """Return the conventional WARC payload digest (Base32-encoded SHA-1), without the ``sha1:`` prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    digest = let(sha1(payload), hex_to_base32)
    return translate(
        digest, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(*key_cols: Column) -> Column:
    """Derive a deterministic UUID from ``key_cols``, so that a retried task writes the same ids."""
    hex_digest = md5(concat_ws(" ", *key_cols))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header from the non-null fields, including the terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF)).cast("binary")


def _escape_url(url: Column) -> Column:
    """Percent-encode spaces and control characters so that the URL cannot corrupt the header."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape_char(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), concat(lit("%"), F.hex(char))
        ).otherwise(char)

    return when(
        url.rlike(unsafe_pattern),
        array_join(transform(split(url, ""), escape_char), ""),
    ).otherwise(url)


def page_records(pages: DataFrame, captured_at: datetime | None = None) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` or now.

    The payload is the UTF-8 encoded HTML, or empty if that is null. The id is stored in ``WARC-Page-ID``, which
    is omitted for a null id. A null URL becomes ``about:blank``. Duplicate rows produce identical records.
    Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    responses = pages.select(
        "page_id",
        coalesce(_escape_url(col("url")), lit("about:blank")).alias("uri"),
        sha1_base32(payload).alias("digest"),
        http_header.alias("http"),
        payload.alias("payload"),
    )
    fields = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": _record_id(
            responses.page_id, responses.uri, responses.digest, lit(date)
        ),
        "WARC-Date": lit(date),
        "WARC-Target-URI": responses.uri,
        "WARC-Page-ID": responses.page_id,
        "WARC-Payload-Digest": concat(lit("sha1:"), responses.digest),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http") + length("payload"),
    }
    return responses.select(
        concat(_build_header("WARC/1.1", fields), "http").alias("header"), "payload"
    )


def revisit_header(original: Column, sequence_number: Column) -> Column:
    """Convert a response's ``header`` to a revisit header, preserving its HTTP header and other fields.

    :param original: a struct with the ``id``, ``uri`` and ``date`` of the record that holds the payload.
    :param sequence_number: disambiguates the revisits of records that have the same id.
    """
    http_header = substring(
        "header", octet_length(_warc_fields()) + len(BLANK_LINE) + 1, length("header")
    )
    fields = {
        "WARC-Type": lit("revisit"),
        "WARC-Record-ID": _record_id(
            get_header_field("WARC-Record-ID"), sequence_number
        ),
        "WARC-Profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": original["id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": original["date"],
        "Content-Length": length(http_header),
    }
    preserved_fields = regexp_replace(
        _warc_fields(), rf"\r\n(?i:WARC-Block-Digest|{'|'.join(fields)}):[^\r\n]*", ""
    )
    return concat(
        preserved_fields.cast("binary"), _build_header("", fields), http_header
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record as a gzip member and strip the trailing zero byte.

    That is the high byte of the size field, so only records of 16 MiB or more need an empty member appended.
    """
    member = zlib.compress(record, 1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _compress_records(
    run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of gzip members. Each chunk is flushed once it reaches ``run_bytes`` and omits its last byte."""

    def build_chunk(members: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"run": pa.array([b"\0".join(members)], pa.binary())})

    members, size = [], 0
    for record in (record.as_py() for batch in batches for record in batch["record"]):
        members.append(_gzip_member(record))
        size += len(members[-1]) + 1
        if size >= run_bytes:
            yield build_chunk(members)
            members, size = [], 0
    if members:
        yield build_chunk(members)


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``.warc.gz`` files to the new directory ``path``, with each record as a separate gzip member.

    Uses Spark's text writer, with the zero byte that ends every member as the line separator,
    so the files are committed like any other output, on any file system that Spark can write to.

    :param file_bytes: target size at which a task rolls over to a new file, which keeps read tasks balanced.
        Records are never split, so a file may exceed it by up to ``CHUNKS_PER_FILE`` records.
    """
    serialized = records.select(
        concat("header", coalesce("payload", lit(b"")), lit(BLANK_LINE)).alias("record")
    )
    chunks = serialized.mapInArrow(
        partial(_compress_records, file_bytes // CHUNKS_PER_FILE), "run binary"
    ).selectExpr("string(run)")
    with transient_shuffles(records.sparkSession):
        chunks.write.option("maxRecordsPerFile", CHUNKS_PER_FILE).text(
            path, compression="none", lineSep="\0"
        )
    folder = Folder(records.sparkSession, path)
    part_files = (name for name in folder.names() if name.endswith(".txt"))
    folder.move_files(
        {name: name.removesuffix(".txt") + ".warc.gz" for name in part_files}, folder
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Records are framed by length, so a payload may contain any bytes."""
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(BLANK_LINE)
            and (line := stream.readline())
        ):
            header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"a WARC record is cut off or has a wrong length: {header[:400]!r}"
            )
        http_header, separator, payload = (
            block.partition(BLANK_LINE)
            if _HTTP_BLOCK.search(header)
            else (b"", b"", block)
        )
        yield header + http_header + separator, payload


class _ConcatenatedStream(io.RawIOBase):
    """Exposes the ``content`` of consecutive rows as a single byte stream."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._batches = batches
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)) and (
            batch := next(self._batches, None)
        ):
            rows = pa.ListArray.from_arrays(
                [0, len(batch)], batch["content"].cast(pa.binary())
            )
            self._current = io.BytesIO(pc.binary_join(rows, b"")[0].as_py())
        return bytes_read


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for file_batches in iter_group_streams(batches, ["file"]):
        for record in _parse_records(
            io.BufferedReader(_ConcatenatedStream(file_batches))
        ):
            records.append(record)
            size += sum(map(len, record))
            if size >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)
                records, size = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files at ``path``. A corrupt file raises an error.

    A compressed file can be any size: Spark's text reader decompresses it in one task and streams its lines
    in order, byte for byte. The text reader would split an uncompressed file, so those are loaded whole.
    """
    use_small_batches(spark)
    file_id = xxhash64("_metadata.file_path").alias("file")
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter="*.warc.gz")
    gzip_content = lines.select(
        file_id, concat(col("value").cast("binary"), lit(b"\n")).alias("content")
    )
    plain_content = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc").select(
        file_id, "content"
    )
    return gzip_content.union(plain_content).mapInArrow(
        _parse_warc_batches, "header binary, payload binary"
    )
