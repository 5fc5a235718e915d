"""Deduplicate repeated word sequences using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo a period. For
any two positions, some shift smaller than the period therefore moves both onto the cover. Anchors
are n-grams hashed only at cover positions, and are shorter than a window by the maximum shift, so
two identical windows always contain an identical anchor at the same offset. Each duplicate anchor
is expanded to the windows that contain it, and those are compared by 128-bit fingerprints.

Fingerprints are shuffled in packed blocks instead of one per row, and no candidate pairs are built.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.documents import document_key, join_by_key, text_bytes
from tallyhouse.llm.tasks import batched_udf, batch_by_size, map_partitions
from tallyhouse.llm.windows import ranges_to_mask, mask_to_ranges
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialise, temporary_table

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# MATCH is a position: the two halves of the document key and the starting word index. ENTRY adds
# the two halves of the n-gram's fingerprint and a flag for known matches.
MATCH = np.dtype([("rank", "u8"), ("variant", "u8"), ("start", "i4")])
ENTRY = np.dtype([("high", "u8"), ("low", "u8"), ("matches", "?"), *MATCH.descr])
FINGERPRINT, PLACE = ("high", "low"), MATCH.names
ENTRIES_PER_BLOCK = 2**18
ENTRIES_PER_BUCKET = 2**21

CUT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by document id (nulls last), then by position, and are matched against the original input.
    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the removed `spans` (half-open
    word ranges) and `kept_text`, the remaining words joined by single spaces.

    Null texts have no words, and nothing is removed from texts shorter than the window. Duplicate
    rows count as one document and get the same result; different texts with the same id are
    ordered by their hash.
    """
    if window < 1:
        raise ValueError("window must be positive")
    # Keep anchors at least a third of the window long so that false positives stay rare.
    period = max(period for period in COVERS if period <= max(1, window * 2 // 3))
    docs = docs.select("doc_id", "text")
    key = document_key().alias("key")
    data = text_bytes().alias("data")

    [max_words] = docs.agg(F.sum(F.length(data) + 1) / 2).first()
    anchors = _find_duplicate_starts(
        docs.select(key, data),
        partial(_anchor_entries, window=window, period=period),
        most_entries=(max_words or 0) * len(COVERS[period]) / period,
        earliest_too=True,
    )
    with temporary_table(anchors, "shared-anchors") as shared_anchors:
        [n_shared] = shared_anchors.agg(
            F.sum(F.length("starts")) / MATCH["start"].itemsize
        ).first()
        windows = _find_duplicate_starts(
            docs.select(key, data).join(shared_anchors, "key"),
            partial(_window_entries, window=window, period=period),
            most_entries=(n_shared or 0) * period,
            earliest_too=False,
        )
        duplicate_windows = materialise(windows, "repeated-windows")

    result = batched_udf(partial(_remove_windows, window=window), CUT_SCHEMA)(
        text_bytes(), "starts"
    )
    kept_text = F.col("cut.kept").cast("string").alias("kept_text")
    return (
        join_by_key(docs, duplicate_windows, "left")
        .select("doc_id", result.alias("cut"))
        .select("doc_id", "cut.n_words", "cut.n_removed", "cut.spans", kept_text)
    )


def _anchor_entries(key: bytes, data: bytes, window: int, period: int) -> np.ndarray:
    """Build an entry for the anchor at each difference-cover position in a text."""
    words, length = data.split(), window - period + 1
    if len(words) < window:
        return np.empty(0, ENTRY)
    starts = np.add.outer(np.arange(0, len(words), period), COVERS[period]).ravel()
    entries = _build_entries(key, starts[starts <= len(words) - length])
    anchors = _iter_ngrams(words, entries["start"], length)
    entries["high"] = np.fromiter(map(xxh3_64_intdigest, anchors), np.uint64)
    return entries


def _window_entries(
    key: bytes, data: bytes, anchors: bytes, window: int, period: int
) -> np.ndarray:
    """Build an entry for each window in a text that contains one of the given anchors."""
    words = data.split()
    ends = np.frombuffer(anchors, np.int32) + 1
    entries = _build_entries(
        key,
        np.flatnonzero(ranges_to_mask(len(words) - window + 1, ends - period, ends)),
    )
    digests = b"".join(
        map(xxh3_128_digest, _iter_ngrams(words, entries["start"], window))
    )
    entries["high"], entries["low"] = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    return entries


def _build_entries(key: bytes, starts: np.ndarray) -> np.ndarray:
    entries = np.zeros(len(starts), ENTRY)
    entries["rank"], entries["variant"] = np.frombuffer(key, ">u8")
    entries["start"] = starts
    return entries


def _iter_ngrams(
    words: list[bytes], starts: np.ndarray, length: int
) -> Iterator[bytes]:
    joined = b" ".join([b"", *words, b""])
    space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    bounds = zip(
        space_offsets[starts].tolist(), space_offsets[starts + length].tolist()
    )
    return (joined[start:end] for start, end in bounds)


def _find_duplicate_starts(
    texts: DataFrame,
    entry_builder: Callable[..., np.ndarray],
    most_entries: float,
    earliest_too: bool,
) -> DataFrame:
    """Return, per document `key`, the packed `starts` of entries whose fingerprint occurs earlier.

    With `earliest_too`, the first occurrence of each duplicate fingerprint is included as well.
    Entries are first matched map-side within their block. Only the earliest entry per fingerprint
    is then shuffled to that fingerprint's bucket, which limits skew: a very common passage adds
    just one entry per block to a bucket. Matches are then bucketed by document.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = num_partitions * (
        1 + int(most_entries / ENTRIES_PER_BUCKET / num_partitions)
    )

    def partition_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        doc_entries = (
            entry_builder(*next(group)) for _, group in groupby(rows, itemgetter(0))
        )
        for block in batch_by_size(
            doc_entries, ENTRIES_PER_BLOCK, lambda entries: len(entries) + 1
        ):
            entries = np.frombuffer(
                bytearray().join(part.tobytes() for part in block), ENTRY
            )
            duplicate_idx = _mark_matches(entries, earliest_too)
            partition_keys = entries["high"].copy()
            partition_keys[duplicate_idx] = _document_partition_key(entries)[
                duplicate_idx
            ]
            yield from _pack_buckets(entries, partition_keys % np.uint64(n_buckets))

    def match_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        for entries in _unpack_buckets(rows, ENTRY):
            _mark_matches(entries, earliest_too)
            matches = entries.compress(entries["matches"])[list(PLACE)].astype(MATCH)
            yield from _pack_buckets(
                matches, _document_partition_key(matches) % np.uint64(n_buckets)
            )

    def group_by_document(rows: Iterator[tuple]) -> Iterator[tuple]:
        for matches in _unpack_buckets(rows, MATCH):
            matches = matches.take(
                np.lexsort([matches[name] for name in reversed(PLACE)])
            )
            keys = np.column_stack([matches["rank"], matches["variant"]]).astype(">u8")
            for start, end in _group_ranges(matches["rank"], matches["variant"]):
                yield keys[start].tobytes(), matches["start"][start:end].tobytes()

    # Sort so that a retried task produces the same blocks.
    rows = texts.sortWithinPartitions("key")
    for step in (partition_entries, match_fingerprints):
        blocks = map_partitions(rows, step, "bucket int, block binary", 32)
        rows = blocks.repartitionById(
            num_partitions, F.col("bucket")
        ).sortWithinPartitions("bucket")
    return map_partitions(rows, group_by_document, "key binary, starts binary")


def _document_partition_key(records: np.ndarray) -> np.ndarray:
    return records["rank"] + records["variant"]


def _pack_buckets(
    records: np.ndarray, buckets: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield one row per bucket, with its records serialized to bytes."""
    order = np.argsort(buckets, kind="stable")
    records = records.take(order)
    buckets = buckets[order]
    for start, end in _group_ranges(buckets):
        yield int(buckets[start]), records[start:end].tobytes()


def _unpack_buckets(rows: Iterator[tuple], kind: np.dtype) -> Iterator[np.ndarray]:
    """Deserialize the records of each bucket. Rows must be sorted by bucket."""
    for _, blocks in groupby(rows, itemgetter(0)):
        yield np.frombuffer(bytearray().join(block for _, block in blocks), kind)


def _mark_matches(entries: np.ndarray, earliest_too: bool) -> np.ndarray:
    """Set `matches` on duplicate fingerprints and return the indexes of all but each earliest."""
    order = np.argsort(entries["high"])
    order = order[~_is_singleton(_is_group_start(entries["high"][order]))]
    order = order[
        np.lexsort([entries[name][order] for name in reversed(FINGERPRINT + PLACE)])
    ]
    is_start = _is_group_start(*[entries[name][order] for name in FINGERPRINT])
    if earliest_too:
        is_match = ~_is_singleton(is_start)
    else:
        earliest = order[is_start][np.cumsum(is_start) - 1]
        is_match = np.any(
            [entries[name][order] != entries[name][earliest] for name in PLACE], axis=0
        )
    entries["matches"][order[is_match]] = True
    return order[~is_start]


def _is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def _is_singleton(is_start: np.ndarray) -> np.ndarray:
    return is_start & np.roll(is_start, -1)


def _group_ranges(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(
        [*np.flatnonzero(_is_group_start(*columns)).tolist(), len(columns[0])]
    )


def _remove_windows(data: bytes, packed_starts: bytes | None, window: int) -> tuple:
    words = data.split()
    if not packed_starts:
        return len(words), 0, [], b" ".join(words)
    starts = np.frombuffer(packed_starts, np.int32)
    is_removed = ranges_to_mask(len(words), starts, starts + window)
    kept_text = b" ".join(compress(words, (~is_removed).tolist()))
    return len(words), int(is_removed.sum()), mask_to_ranges(is_removed), kept_text
