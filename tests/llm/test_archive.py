"""All pages and corrupt files here are synthetic test data."""

import base64
import gzip
import hashlib
import random
import shutil
import zlib
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from roomledger.llm import archive as archive_module
from roomledger.llm.archive import Archive
from roomledger.llm.queries import archived_pages
from roomledger.llm.warc import (
    CHUNKS_PER_FILE,
    get_header_field,
    page_records,
    read_warc,
    write_warc,
)
from tests.llm.support import (
    make_random_text,
    create_df_from_ddl,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, settings, collect_tuples

COLUMNS = "page_id long, url string, html string"
PAGES = [
    (5, "http://example.com/b", "<p>é 東京</p>"),
    (3, "http://example.com/a", "<p>é 東京</p>"),
    (3, "http://example.com/a", "<p>é 東京</p>"),
    (None, None, "<p>é 東京</p>"),
    (
        7,
        "http://example.com/a b\r\nContent-Length: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (9, "", ""),
    (8, None, None),
    (10, "http://example.com/long", "long " * 3_500_000),
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:  6\r\n\r\na\r\n\r\nb\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 27\r\n\r\n"
    b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n\xfe\x00\r\n\r\n"
)


def make_page_records(spark, pages):
    return page_records(
        create_df_from_ddl(spark, COLUMNS, pages),
        datetime(2024, 1, 1, tzinfo=timezone.utc),
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_job_lists_responses_and_revisits(spark, tmp_path, pages, without_broadcast):
    with_conflicting_columns(create_df_from_ddl(spark, COLUMNS, pages)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected)


def test_deduplicates_payloads_and_restores_records_exactly(spark, tmp_path):
    records = make_page_records(spark, PAGES[:-1])
    archive = Archive.create(records, str(tmp_path / "archive"))
    assert archive.payloads.count() == 3
    assert_rows_equal(archive.restore(), records)
    type_counts = (
        archive.with_revisits(
            get_header_field("WARC-Page-ID").cast("long"), min_bytes=1
        )
        .groupBy(get_header_field("WARC-Type"))
        .count()
    )
    assert_rows_equal(type_counts, [("response", 4), ("revisit", 3)])


def test_restore_shuffles_only_headers(spark, tmp_path, without_broadcast):
    pages = [(page_id, None, f"page {page_id}") for page_id in range(200)]
    restored = Archive.create(
        make_page_records(spark, pages), str(tmp_path / "it's an archive")
    ).restore()
    assert get_final_plan(restored).count("Exchange") == 1


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = make_page_records(spark, PAGES[:-1])
    write_warc(
        records.coalesce(1), str(tmp_path / "warc"), file_bytes=1000 * CHUNKS_PER_FILE
    )
    members = []
    for file in (tmp_path / "warc").glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append((decompressor.decompress(remaining),))
            remaining = decompressor.unused_data
    assert_rows_equal(
        members,
        [
            (header + payload + b"\r\n\r\n",)
            for header, payload in collect_tuples(records)
        ],
    )


def test_file_size_is_bounded_with_skewed_page_sizes(spark, tmp_path):
    records = make_page_records(
        spark,
        [
            (page_id, None, make_random_text(page_id, 400 if page_id < 600 else 1))
            for page_id in range(2000)
        ],
    )
    write_warc(records.coalesce(1), str(tmp_path / "warc"), file_bytes=300_000)
    *full_sizes, last_size = (
        file.stat().st_size
        for file in sorted((tmp_path / "warc").glob("part-*.warc.gz"))
    )
    assert (
        len(full_sizes) >= 3
        and min(full_sizes) >= 300_000
        and max(*full_sizes, last_size) < 360_000
    )
    assert_rows_equal(read_warc(spark, str(tmp_path / "warc")), records)


def test_third_party_files_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "in" / "whole.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    archive = Archive.create(
        read_warc(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    restored = sorted(
        (
            header + payload + b"\r\n\r\n"
            for header, payload in collect_tuples(archive.restore())
        ),
        reverse=True,
    )
    assert b"".join(restored[::2]) == b"".join(restored[1::2]) == THIRD_PARTY_WARC
    write_warc(archive.with_revisits(), str(tmp_path / "out"))
    [(header, payload)] = collect_tuples(
        read_warc(spark, str(tmp_path / "out")).where(
            get_header_field("WARC-Type") == "revisit"
        )
    )
    assert (
        header.endswith(b"Content-Length: 25\r\n\r\nHTTP/1.0 200 OK\r\nX: \xff\r\n\r\n")
        and payload == b""
    )


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_WARC[:-5], THIRD_PARTY_WARC[:20], b"<html>"]
)
def test_corrupt_file_raises(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match="WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_binary_payloads_round_trip_across_arrow_batches(spark, tmp_path):
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 4096, 65_536, 900_000)
    ]
    payloads += [b"\r\r\n\n\r", b"\n\xef\xbb\xbf\n" * 50]
    records = [
        (b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(payload), payload)
        for payload in payloads
    ]
    write_warc(
        create_df_from_ddl(spark, "header binary, payload binary", records).coalesce(2),
        str(tmp_path / "warc"),
    )
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    with settings(spark, small_batch_conf):
        assert_rows_equal(read_warc(spark, str(tmp_path / "warc")), records)


def test_truncated_record_does_not_continue_into_next_file(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_WARC + THIRD_PARTY_WARC[:20], 0)
    )
    (tmp_path / "sound.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.files.minPartitionNum", 1)
    with pytest.raises(Exception, match="WARC record"):
        read_warc(single_partition_session, str(tmp_path)).collect()


def test_truncated_gzip_member_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_WARC) + gzip.compress(THIRD_PARTY_WARC)[:12]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_tampered_payload_raises(spark, tmp_path):
    archive = Archive.create(
        make_page_records(spark, PAGES[:1]), str(tmp_path / "archive")
    )
    tampered_dir = shutil.copytree(
        archive.path, tmp_path / "altered", ignore=shutil.ignore_patterns("*.crc")
    )
    (file,) = tampered_dir.glob("payloads/*.parquet")
    pq.write_table(pq.read_table(file).set_column(1, "payload", [[b"other"]]), file)
    with pytest.raises(Exception, match="no intact payload"):
        Archive(spark, str(tampered_dir)).restore().collect()


def test_digest_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_module, "_address", lambda: lit("same"))
    with pytest.raises(Exception, match="different payloads"):
        Archive.create(make_page_records(spark, PAGES[:-1]), str(tmp_path / "archive"))
