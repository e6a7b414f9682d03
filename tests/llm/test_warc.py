"""Tests for WARC write/read round trips and detection of corrupt archives."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, run_corpus_sql
from yearahead.llm.jobs import archive_pages, read_corpus_table
from yearahead.llm.sql import ARCHIVED_RECORDS_SQL
from yearahead.llm.warc import read_archives, write_archives
from yearahead.llm.warc_records import parse_record
from yearahead.operators import joins
from yearahead.session import small_table

PAGES_SCHEMA = "page_id long, url string, html string"

# A synthetic record in the style of a third-party WARC writer. Tests corrupt it deliberately.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    b"WARC-Block-Digest: md5:%b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    % hashlib.md5(b"hello").hexdigest().encode()
)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, pages, output_dir, **write_options):
    pages_df = small_table(spark, pages, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "digest": lit(2)}
    )
    write_archives(
        pages_df.repartition(3), str(output_dir / "archives"), **write_options
    )
    return read_archives(spark, str(output_dir / "archives")).collect()


def test_job_lists_every_page_and_writes_standard_zstd_files(
    spark, small_dir, tmp_path
):
    pages = read_corpus_table(spark, small_dir, "pages").collect()
    expected = [
        (p.page_id, len(p.html.encode()), digest(p.html), "response", None)
        for p in pages
    ]
    assert sorted(archive_pages(spark, small_dir, str(tmp_path)).collect()) == sorted(
        expected
    )

    (archive,) = (
        path.read_bytes() for path in (tmp_path / "archives").glob("part*.warc.zst")
    )
    magic, dict_size = struct.unpack_from("<II", archive)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
    )
    decompressed = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert magic == 0x184D2A5D and decompressed.count(b"WARC/1.1\r\n") == len(pages)


def test_edge_case_payloads_and_urls_round_trip_across_multiple_archives(
    spark, tmp_path
):
    payloads = [
        *EDGE_CASE_TEXTS[1:],
        RECORD.decode(),
        "\r\n\r\n",
        generate_text(200_000),
        "a" * 300_000,
    ]
    pages = [
        (n, f"http://a.example/{n} é\r\nWARC-Type: x", html)
        for n, html in enumerate(payloads)
    ]
    rows = round_trip(spark, pages, tmp_path, archive_bytes=1)
    assert {row.page_id: row.payload.decode() for row in rows} == dict(
        enumerate(payloads)
    )
    assert all(
        row.url == f"http://a.example/{row.page_id}%20é%0D%0AWARC-Type:%20x"
        for row in rows
    )
    assert len({row.archive for row in rows}) == len(pages)


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    pages = [
        (9, "u", "same"),
        (-3, None, "same"),
        (None, "u", "same"),
        (9, "u", "same"),
    ]
    pages += [(5, "u", None), (4, "", ""), (4, "", ""), (None, "u", "alone")]
    rows = round_trip(spark, pages, tmp_path)
    assert Counter(
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows
    ) == {
        (-3, "response", None, 4): 1,
        (9, "revisit", -3, 4): 2,
        (None, "revisit", -3, 4): 1,
        (4, "response", None, 0): 2,
        (5, "revisit", 4, 0): 1,
        (None, "response", None, 5): 1,
    }
    rows_by_id = {row.page_id: row for row in rows}
    assert (
        rows_by_id[9].headers["warc-refers-to"]
        == rows_by_id[-3].headers["warc-record-id"]
    )
    assert (
        rows_by_id[9].payload is None
        and rows_by_id[9].payload_digest == f"sha1:{digest('same')}"
    )


def test_deduplication_above_broadcast_threshold_matches_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 1)
    html_expr = "IF(id % 3 = 0, NULL, 'é' || id % 700) AS html"
    pages_df = spark.range(2000).selectExpr("-id AS page_id", "'u' AS url", html_expr)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_corpus_sql(ARCHIVED_RECORDS_SQL, pages=pages_df)
    assert_same_rows(archive_pages(spark, str(tmp_path)), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    rows = round_trip(spark, pages, tmp_path, min_revisit_bytes=4)
    assert [row.page_id for row in rows if row.record_type == "revisit"] == [4]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == []


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"WARC/1.0", b"HTTP/1.0", "WARC version"),
        (b"Length: 5", b"Length: 6", "content-length"),
        (b"Length: 5", b"Length: five", "content-length"),
        (b"hello\r\n\r\n", b"hello", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"WARC-Record-ID", b"Other", "lacks warc-record-id"),
        (b"resource", b"revisit", "lacks warc-profile"),
        (b"warc-type:", b"warc-type", "no colon"),
        (b"05Z", b"05+01", "warc-date"),
    ],
)
def test_rejects_malformed_record(old, new, problem):
    assert parse_record(RECORD)["url"] == "http://a.example/"
    with pytest.raises(ValueError, match=problem):
        parse_record(RECORD.replace(old, new))


def test_recovers_valid_records_from_corrupt_archive_with_compressed_dictionary(
    spark, tmp_path
):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + b"%d" % n for n in range(200)]
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        3, dictionary, write_checksum=True, write_content_size=False
    )
    valid_frame = compressor.compress(RECORD)
    bad_checksum_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    dict_frame = struct.pack("<II", 0x184D2A5D, len(compressed_dict)) + compressed_dict
    (tmp_path / "a.warc.zst").write_bytes(
        dict_frame + valid_frame + bad_checksum_frame + valid_frame + valid_frame[:-6]
    )

    rows = read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [row.payload for row in rows] == [b"hello", None, b"hello", None]
    assert [row.offset for row in rows] == [
        len(dict_frame) + n * len(valid_frame) for n in range(4)
    ]
    assert "checksum" in rows[1].problem and "ends within a frame" in rows[3].problem
    with pytest.raises(PythonException, match="a.warc.zst, byte"):
        read_archives(spark, str(tmp_path)).collect()
