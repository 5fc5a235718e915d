"""Tests for WARC archive I/O, using synthetic pages and some deliberately corrupted archives."""

import base64
import gzip
from hashlib import sha1

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.llm.warc_records import (
    MalformedRecordError,
    extract_http_payload,
    read_records,
)
from tallyhouse.session import settings
from tests.llm.corpus import NO_BROADCAST_CONF, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\nWiki\r\nA\r\npedia\r\n0\r\n\r\n0\r\nTrailer: y\r\n\r\n"
)
PAYLOAD = b"Wikipedia\r\n0\r\n"


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_warc_record(block, **fields):
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    headers += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return b"WARC/1.0\r\n" + headers.encode() + b"\r\n" + block + b"\r\n\r\n"


def make_segmented_records(
    origin_id, message=CHUNKED_RESPONSE, total=len(CHUNKED_RESPONSE)
):
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": origin_id}
    return [
        make_warc_record(
            message[:20], Type="response", Record_ID=origin_id, Segment_Number=1
        ),
        make_warc_record(message[20:60], Segment_Number=2, **continuation_fields),
        make_warc_record(
            message[60:],
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation_fields,
        ),
    ]


def test_decodes_chunked_transfer_encoding():
    assert extract_http_payload(CHUNKED_RESPONSE) == PAYLOAD
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\nplain") == b"1\r\nplain"


@pytest.mark.parametrize(
    "body", [b"", b"zz\r\n", b"5\r\nabc\r\n0\r\n\r\n", b"1\r\na\r\n"]
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text(1, 30_000)
    adversarial_text = "é😀\0\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    rows = [
        (3, "http://a.example/\r\nWARC-Type: é", long_text),
        (2, None, long_text),
        (None, "http://b.example/", long_text),
        (4, "http://c.example/", None),
        (5, "http://c.example/", ""),
        *[(-6, "http://d.example/", adversarial_text * 99)] * 2,
    ]
    path = str(tmp_path / "archives")
    with settings(spark, NO_BROADCAST_CONF):
        write_archives(pages(spark, rows), path, segment_bytes=1000)
        records_df = resolve_revisits(read_archives(spark, path))
    assert_rows_equal(
        records_df.select(
            "page_id", "url", "record_type", "refers_to", "payload", "problem"
        ),
        [
            (2, "about:blank", "response", None, long_text.encode(), None),
            (
                3,
                "http://a.example/%0D%0AWARC-Type:%20%C3%A9",
                "revisit",
                2,
                long_text.encode(),
                None,
            ),
            (None, "http://b.example/", "revisit", 2, long_text.encode(), None),
            (4, "http://c.example/", "response", None, b"", None),
            (5, "http://c.example/", "revisit", 4, b"", None),
            *[
                (
                    -6,
                    "http://d.example/",
                    "response",
                    None,
                    adversarial_text.encode() * 99,
                    None,
                )
            ]
            * 2,
        ],
    )
    assert records_df.filter("page_id = 2").first().n_segments > 200
    for archive in (tmp_path / "archives").glob("*.warc.gz"):
        decompressed = gzip.decompress(archive.read_bytes())
        assert all(len(block) <= 1000 for _, block in read_records(decompressed))


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    path = str(tmp_path / "archives")
    rows = [(n, "http://a.example/", "é" * (1 + n // 2)) for n in range(4)]
    write_archives(pages(spark, rows), path, min_revisit_bytes=4)
    assert_rows_equal(
        read_archives(spark, path).select("page_id", "record_type"),
        [(0, "response"), (1, "response"), (2, "response"), (3, "revisit")],
    )


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    first, second, third = make_segmented_records("whole")
    # Deliberately corrupted records covering different failure modes, plus one valid revisit.
    corrupt_records = [
        *make_segmented_records("gap")[::2],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("endless")[:2],
        *make_segmented_records("short", total=999),
        *make_segmented_records("disputed"),
        make_segmented_records("disputed", CHUNKED_RESPONSE.upper())[1],
        make_warc_record(
            CHUNKED_HEADERS + b"zz", Type="response", Record_ID="unframed"
        ),
        make_warc_record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="altered",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(b"", Type="revisit", Record_ID="orphan", Refers_To="gap"),
        make_warc_record(b"", Type="revisit", Record_ID="again", Refers_To="whole"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join([third, second, *corrupt_records]))
    gzip_members = [gzip.compress(segment) for segment in (second, first, third)]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip_members)[:-30])
    assert_rows_equal(
        resolve_revisits(read_archives(spark, str(tmp_path))).select(
            "record_id", "payload", "problem"
        ),
        [
            ("whole", PAYLOAD, None),
            ("again", PAYLOAD, None),
            ("gap", None, "missing segment"),
            ("headless", None, "missing segment"),
            ("endless", None, "missing segment"),
            ("short", None, "wrong total length"),
            ("disputed", None, "conflicting segments"),
            ("unframed", None, "bad chunk framing"),
            ("altered", None, "wrong digest"),
            ("orphan", None, "missing response"),
            (None, None, "damaged archive"),
        ],
    )


def test_handles_empty_input(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(pages(spark, []), path)
    assert resolve_revisits(read_archives(spark, path)).isEmpty()


def test_query_round_trips_all_pages(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(
        collect_rows(read_table(spark, sample_dir, "pages").drop("url"))
    ):
        first_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(sha1(html.encode()).digest()).decode()
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest, *record_fields, None))
    assert_rows_equal(queries.archived_pages(spark, sample_dir), expected)
