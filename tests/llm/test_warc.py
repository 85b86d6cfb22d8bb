"""WARC archives use standard gzip members and round-trip losslessly. Corruption is reported per record."""

import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.errors import AnalysisException

from reelmill.llm import warc
from reelmill.llm.kernels.records import digest, encode_gzip_member, read_records
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, collect_sorted_rows

SCHEMA = "page_id BIGINT, url STRING, html STRING, text STRING, refers_to STRING"
# Synthetic test content that mimics WARC headers and record terminators.
WARC_INJECTION_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f"


def round_trip_pages(spark, table, output_dir, pages, **write_options):
    warc.write_archives(
        table(SCHEMA, [(*page, "extra", "extra") for page in pages]),
        str(output_dir),
        **write_options,
    )
    return warc.read_archives(spark, str(output_dir))


def summary(records_df):
    id_exprs = (
        f"bigint(headers['{name}'])" for name in ("page-id", "refers-to-page-id")
    )
    return records_df.selectExpr(*id_exprs, "record_type", "payload", "fault")


def test_pages_round_trip(spark, table, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        WARC_INJECTION_PAYLOAD,
        random.Random(0).randbytes(200_000).hex(),
        "long " * 3_500_000,
    ]
    pages = [
        (page_id, f"https://example.org/ä {page_id}{WARC_INJECTION_PAYLOAD}", html)
        for page_id, html in enumerate(htmls)
    ]
    records_df = round_trip_pages(spark, table, tmp_path / "a folder", pages)
    assert_rows_equal(
        summary(records_df),
        [
            (page_id, None, "response", html.encode(), None)
            for page_id, _, html in pages
        ],
    )
    digests = [
        (base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),)
        for html in htmls
    ]
    assert_rows_equal(records_df.select("payload_digest"), digests)
    streamed_df = warc.read_archives(
        spark, str(tmp_path / "a folder"), whole_archive_bytes=0
    )
    assert collect_sorted_rows(streamed_df.drop("payload")) == collect_sorted_rows(
        records_df.drop("payload")
    )


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_payloads_become_revisits_of_smallest_id(
    spark, table, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    pages = [(page_id, None, "same") for page_id in (5, 2, 2, 9, 9, None)] + [
        (3, None, None),
        (4, "", ""),
        (9, "u", "other"),
    ]
    records_df = round_trip_pages(spark, table, tmp_path / "out", pages)
    responses = [(2, b"same"), (2, b"same"), (None, b"same"), (3, b""), (9, b"other")]
    expected = [
        (page_id, None, "response", payload, None) for page_id, payload in responses
    ]
    assert_rows_equal(
        summary(records_df),
        expected
        + [(*ids, "revisit", b"", None) for ids in ((5, 2), (9, 2), (9, 2), (4, 3))],
    )
    rows = records_df.collect()
    referenced_ids = {
        row.headers["warc-refers-to"] for row in rows if row.record_type == "revisit"
    }
    assert referenced_ids == {
        row.record_id for row in rows if row.headers.get("page-id") in ("2", "3")
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, table, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "äb"), (4, "u", "äb")]
    records_df = round_trip_pages(
        spark, table, tmp_path / "out", pages, min_revisit_bytes=3
    )
    assert [row[1] for row in collect_sorted_rows(summary(records_df))] == [
        None,
        None,
        None,
        3,
    ]


def test_archives_are_split_by_size_with_one_gzip_member_per_record(
    spark, table, tmp_path
):
    pages_df = table(
        "page_id BIGINT, url STRING, html STRING",
        [(page_id, "u", f"{page_id:9}" * 9000) for page_id in range(40)],
    )
    warc.write_archives(
        pages_df.coalesce(1), str(tmp_path / "out"), archive_megabytes=1
    )
    archives = {
        path.name: path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    }
    assert (
        len(archives) > 2
        and sum(
            gzip.decompress(data).count(b"WARC/1.1\r\n") for data in archives.values()
        )
        == 40
    )
    for row in warc.read_archives(spark, str(tmp_path / "out")).collect():
        content = zlib.decompressobj(31).decompress(
            archives[row.archive.rpartition("/")[2]][row.offset :]
        )
        assert content.startswith(b"WARC/1.1") and content.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_reader_reports_each_corruption_type_and_continues():
    valid_member = encode_gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest(b"content")},
        b"content",
        6,
    )
    decompressed = gzip.decompress(valid_member)
    # These members are corrupted on purpose.
    corrupt_members = {
        "damaged gzip member": valid_member[:40] + bytes(9) + valid_member[49:],
        "wrong content length": gzip.compress(
            decompressed.replace(b"Length: 7", b"Length: 6")
        ),
        "wrong block digest": gzip.compress(
            decompressed.replace(b"content", b"CONTENT")
        ),
        "wrong payload digest": encode_gzip_member(
            {"WARC-Payload-Digest": digest(b"other")}, b"content", 6
        ),
        "not a WARC record": gzip.compress(b"something else"),
    }
    stream = io.BytesIO(
        b"".join(member + valid_member for member in corrupt_members.values())
        + valid_member[:-5]
    )
    expected = [fault for name in corrupt_members for fault in (name, None)] + [
        "damaged gzip member"
    ]
    assert [record.fault for record in read_records(stream)] == expected


def test_empty_table_writes_no_records_and_existing_output_is_not_overwritten(
    spark, table, tmp_path
):
    assert round_trip_pages(spark, table, tmp_path / "out", []).count() == 0
    with pytest.raises(AnalysisException):
        round_trip_pages(spark, table, tmp_path / "out", [(1, "u", "page")])
