"""Read and write web pages as WARC archives, with support for segmented and revisit records.

A large record is written as a first segment plus `continuation` records, which may be in any file.
The reader groups segments by origin ID, sorts them by segment number, validates the total length,
and then decodes the chunked transfer encoding. Only segmented records are shuffled.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from itertools import repeat
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_partitions
from tallyhouse.llm.warc_records import (
    RESPONSE_HEADERS,
    MalformedRecordError,
    extract_http_payload,
    build_http_response,
    payload_digest,
    read_records,
    parse_long,
    write_record,
)
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialise

# Standard WARC profile URI for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_URL = "about:blank"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
MAX_SEGMENT_BYTES = 2**23
MAX_FILE_BYTES = 2**27

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "n_segments int, payload binary, payload_bytes long, payload_digest string, problem string"
)
SEGMENT_SCHEMA = (
    "origin string, number long, total long, fields array<array<string>>, block binary"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 2**14,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to gzipped WARC files in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls
    last, ties broken by URL) is written as a response and the others as revisits. Blocks larger
    than `segment_bytes` are segmented. Null HTML is written as an empty payload, a null URL becomes
    `about:blank`, and invalid URL characters are percent-encoded. Duplicate rows produce identical
    records.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be from 1 to {MAX_SEGMENT_BYTES}")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.coalesce("url", F.lit(UNKNOWN_URL))).alias("url")
    captures = pages.select(
        F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", url).alias("page"),
        F.sha2(payload, 256).alias("content"),
        payload.alias("payload"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    originals = materialise(originals.drop("copies"), "originals")
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    members = map_partitions(
        salted_lookup(captures, originals, ["content"], "left"),
        partial(
            _serialize_pages,
            date=f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            segment_bytes=segment_bytes,
        ),
        "member binary, last binary",
    )
    _write_gzip_members(members, path, MAX_FILE_BYTES // segment_bytes)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a directory, returning one row per logical record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `n_segments`,
    and the decoded `payload` with its `payload_bytes` and `payload_digest`. The payload columns are
    null for revisits and whenever `problem` is set: missing or conflicting segments, a length or
    digest mismatch, or invalid framing. A corrupt file yields the records before the corruption,
    plus an error row with `problem` set and the file path as `url`.

    Each file (at its on-disk size) and each reassembled record must fit in a task's memory.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select("path", "content")
    segments = map_partitions(files, _read_segments, SEGMENT_SCHEMA, 16)
    groups = segments.groupBy("origin").agg(
        F.count_if(F.col("number") == 1).alias("copies"),
        F.sort_array(F.collect_set(F.struct("number", "total", "fields", "block"))),
    )
    unsegmented = map_partitions(files, _read_unsegmented_records, RECORD_SCHEMA)
    return unsegmented.union(
        map_partitions(groups, _reassemble_segments, RECORD_SCHEMA, 16)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, copying the payload columns and the page id (`refers_to`).

    The input is materialized once, so drop `payload` first if it is not needed. A revisit whose
    response is missing or unreadable is flagged in `problem`.
    """
    records = materialise(records, "warc-records")
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        records.filter(~is_revisit & F.isnull("problem"))
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct("page_id", *payload_columns)).alias("response"))
    )
    revisits = salted_lookup(
        records.filter(is_revisit), responses, ["refers_to_record"], "left"
    )
    resolved = revisits.withColumns(
        {
            **{name: F.col("response")[name] for name in payload_columns},
            "refers_to": F.col("response.page_id"),
            "problem": F.when(F.isnull("response"), "missing response"),
        }
    )
    return records.filter(~is_revisit).unionByName(resolved.drop("response"), True)


def _record_id(page: Mapping, content_hash: str) -> str:
    name = f"{page['page_id']} {content_hash} {page['url']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _serialize_pages(
    rows: Iterator[tuple], date: str, segment_bytes: int
) -> Iterator[tuple]:
    for page, content_hash, payload, original in rows:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page, content_hash),
            "WARC-Date": date,
            "WARC-Target-URI": quote(page["url"], URL_SAFE_CHARS),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if original in (None, page):
            records = _write_segments(
                fields, build_http_response(payload), segment_bytes
            )
        else:
            fields["WARC-Type"] = "revisit"
            fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = _record_id(original, content_hash)
            records = [write_record(fields, RESPONSE_HEADERS)]
        yield from ((record[:-1], record[-1:]) for record in records)


def _write_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    first, *rest = [
        block[offset : offset + segment_bytes]
        for offset in range(0, len(block), segment_bytes)
    ]
    yield write_record({**fields, "WARC-Segment-Number": 1 if rest else None}, first)
    origin_id = fields["WARC-Record-ID"]
    for number, segment in enumerate(rest, start=2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}{number}')}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(rest) + 1 else None
            ),
        }
        yield write_record(continuation, segment)


def _write_gzip_members(members: DataFrame, path: str, records_per_file: int) -> None:
    """Concatenate gzip members into files on any file system, using Spark's commit protocol.

    The text writer passes bytes through unchanged but appends a line separator to each row. A
    member under 16 MB uncompressed ends with a zero byte (the high byte of its length field), so
    that byte doubles as the separator.
    """
    ends_with_zero = F.col("last") == F.lit(b"\0")
    member = F.when(ends_with_zero, F.col("member")).otherwise(
        F.raise_error("a record's header is too long")
    )
    writer = members.select(member.cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(members.sparkSession, path)
    for [name] in folder.find("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def _read_unsegmented_records(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, archive in files:
        try:
            for fields, block in read_records(archive):
                if "warc-segment-number" not in fields:
                    yield _decode_record(fields, block, n_segments=1)
        except MalformedRecordError as error:
            yield _build_record_row({"warc-target-uri": path}, 0, problem=str(error))


def _read_segments(files: Iterator[tuple]) -> Iterator[tuple]:
    for _, archive in files:
        # Corrupt files are already reported by `_read_unsegmented_records`.
        with suppress(MalformedRecordError):
            for fields, block in read_records(archive):
                if "warc-segment-number" in fields:
                    origin_id = fields.get("warc-segment-origin-id") or fields.get(
                        "warc-record-id"
                    )
                    number = parse_long(fields["warc-segment-number"])
                    total_length = parse_long(fields.get("warc-segment-total-length"))
                    yield origin_id, number, total_length, (
                        list(fields.items()) if number == 1 else []
                    ), block


def _reassemble_segments(groups: Iterator[tuple]) -> Iterator[tuple]:
    for origin_id, copies, segments in groups:
        fields = {"warc-record-id": origin_id, **dict(segments[0]["fields"])}
        block = b"".join(segment["block"] for segment in segments)
        if problem := _check_segments(segments, len(block)):
            record = _build_record_row(fields, len(segments), problem=problem)
        else:
            record = _decode_record(fields, block, len(segments))
        yield from repeat(record, max(copies, 1))


def _check_segments(segments: Sequence[Mapping], actual_length: int) -> str | None:
    numbers = [segment["number"] for segment in segments]
    if len(set(numbers)) < len(numbers):
        return "conflicting segments"
    if numbers != list(range(1, len(numbers) + 1)) or segments[-1]["total"] is None:
        return "missing segment"
    return None if segments[-1]["total"] == actual_length else "wrong total length"


def _decode_record(fields: Mapping[str, str], block: bytes, n_segments: int) -> tuple:
    """Build a record row, extracting the payload and validating it against the declared digest."""
    if fields.get("warc-type") == "revisit":
        return _build_record_row(fields, n_segments)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    try:
        payload = extract_http_payload(block) if is_http else block
    except MalformedRecordError as error:
        return _build_record_row(fields, n_segments, problem=str(error))
    digest = payload_digest(payload)
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1" and len(expected) == len(digest) and expected != digest:
        return _build_record_row(fields, n_segments, problem="wrong digest")
    return _build_record_row(fields, n_segments, (payload, len(payload), digest))


def _build_record_row(
    fields: Mapping[str, str],
    n_segments: int,
    payload_values: tuple = (None, None, None),
    problem: str | None = None,
) -> tuple:
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        parse_long(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        n_segments,
        *payload_values,
        problem,
    )
