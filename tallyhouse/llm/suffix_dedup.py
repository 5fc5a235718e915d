"""Remove duplicate byte strings using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first `window` bytes only, with most-significant-digit (MSD) passes.
The groups still tied at that depth are exactly the duplicate windows.

A corpus has one suffix per byte, far too many to shuffle individually. Each suffix is therefore
bucketed by a minimizer of its window. Identical windows share a bucket, and adjacent suffixes
usually do too, so they are shuffled as one run of bytes. Buckets are sorted independently, and

- a run that is alone in its bucket and has no repeated window hash cannot contain a duplicate, so
  its bytes are never shuffled;
- identical runs are sorted once, with their count as the weight of their suffixes;
- a bucket with too many runs for one task is split into shorter runs, spread over more buckets.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.documents import document_key, join_by_key, text_bytes
from tallyhouse.llm.tasks import batched_udf, batch_by_size, map_partitions
from tallyhouse.llm.windows import (
    ranges_to_mask,
    rolling_hashes,
    sliding_minimum,
    mask_to_ranges,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.sources.scratch import materialise, temporary_table

DIGIT_BYTES = 8
SUFFIXES_PER_SECTION = 2**17
# A task batches whole buckets for sorting until their runs total this many bytes.
BYTES_PER_SORT = 2**18
# Runs in a skewed bucket are split into runs that are shorter by this factor.
SHORTENING = 16

RUN_SCHEMA = "key binary, copies long, offset int, size int, bucket long, run binary, loops boolean"
CUT_SCHEMA = "n_removed long, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, max_bucket_runs: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that also occurs elsewhere.

    All occurrences are removed, including the first. Substrings never cross documents, may overlap,
    and are matched against the original input. Returns one row per input row: `doc_id`, `n_bytes`,
    `n_removed`, the maximal removed `spans` (half-open UTF-8 byte ranges) and the `kept` bytes.
    Span boundaries may fall inside a multibyte character. Null texts are treated as empty, texts
    shorter than the window are unchanged, and identical rows count as duplicates of each other.
    `max_bucket_runs` only limits the work per task and does not affect the result.
    """
    if window < 1 or max_bucket_runs < 1:
        raise ValueError("window and max_bucket_runs must be positive")
    texts = docs.select(
        document_key().alias("key"),
        F.lit(1).alias("copies"),
        text_bytes().alias("data"),
    )
    duplicates = _repeated_spans(
        texts, window, max(1, window * 5 // 8), max_bucket_runs
    )
    spans = duplicates.groupBy("key").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    with_spans = join_by_key(
        docs.select("doc_id", "text"), materialise(spans, "spans"), "left"
    )
    result = batched_udf(_remove_spans, CUT_SCHEMA)(
        text_bytes(), F.flatten("spans")
    ).alias("cut")
    n_bytes = F.length(text_bytes()).cast("long").alias("n_bytes")
    return with_spans.select("doc_id", n_bytes, result).select(
        "doc_id", "n_bytes", "cut.*"
    )


def _repeated_spans(
    texts: DataFrame, window: int, width: int, max_bucket_runs: int
) -> DataFrame:
    """Return the `key`, `start` and `end` of each span of duplicate windows. Spans may overlap.

    Each text is weighted by its `copies`. A run has at most `width` suffixes.
    """
    split_runs = partial(_split_into_runs, window=window, width=width)
    with temporary_table(
        map_partitions(texts, split_runs, RUN_SCHEMA, 8192), "runs"
    ) as runs:
        candidates = materialise(_filter_candidate_runs(runs), "candidate-runs")

    with temporary_table(
        _deduplicate_runs(candidates, texts), "distinct-runs"
    ) as distinct_runs:
        # Single-window runs share a bucket only on a hash collision, and cannot be split further.
        is_skewed = (F.col("bucket_runs") > max_bucket_runs) & F.lit(width > 1)
        buckets = distinct_runs.filter(~is_skewed).select(
            "bucket", "run", "copies", "data"
        )
        spans = map_partitions(
            buckets.repartition("bucket").sortWithinPartitions("bucket"),
            partial(_sort_buckets, window=window),
            "run binary, start int, end int",
            8192,
        )
        skewed_runs = distinct_runs.filter(is_skewed).select(
            F.col("run").alias("key"), "copies", "data"
        )
        if not skewed_runs.isEmpty():
            reduced_width = max(1, width // SHORTENING)
            spans = spans.union(
                _repeated_spans(skewed_runs, window, reduced_width, max_bucket_runs)
            )
        spans = materialise(spans, "run-spans")

    text_offsets = [
        (F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return salted_lookup(candidates, spans, ["run"]).select("key", *text_offsets)


def _filter_candidate_runs(runs: DataFrame) -> DataFrame:
    """Keep only the runs whose bucket may contain a duplicate window."""
    weights = runs.groupBy("bucket").agg(
        F.sum(F.col("copies") + F.col("loops").cast("int")).alias("weight")
    )
    candidate_buckets = weights.filter(F.col("weight") > 1).select("bucket")
    return salted_lookup(runs.drop("loops"), candidate_buckets, ["bucket"], "left_semi")


def _deduplicate_runs(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct run with its `copies`, its `data` and its bucket's run count."""
    runs = candidates.groupBy("bucket", "run", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "offset")).alias("place")
    )
    bucket_sizes = runs.groupBy("bucket").agg(F.count("*").alias("bucket_runs"))
    run = F.struct("bucket", "bucket_runs", "run", "copies", "place.offset", "size")
    runs_by_key = (
        lookup(runs, bucket_sizes, ["bucket"])
        .groupBy("place.key")
        .agg(F.collect_list(run).alias("runs"))
    )
    distinct_texts = texts.select("key", "data").dropDuplicates(["key"])
    data = F.col("data").substr(F.col("offset") + 1, F.col("size"))
    return (
        distinct_texts.join(runs_by_key, "key")
        .select("data", F.inline("runs"))
        .select("bucket", "bucket_runs", "run", "copies", data.alias("data"))
    )


def _split_into_runs(
    texts: Iterator[tuple], window: int, width: int
) -> Iterator[tuple]:
    """Split each text's suffixes into runs, one section at a time, and key each run by its hash."""
    for key, copies, data in texts:
        for base in range(0, len(data) - window + 1, SUFFIXES_PER_SECTION):
            section = data[base : base + SUFFIXES_PER_SECTION + window - 1]
            for start, end, bucket, may_repeat in _iter_runs(section, window, width):
                run = section[start : end + window - 1]
                yield key, copies, base + start, len(run), bucket, xxh3_128_digest(
                    run
                ), may_repeat


def _iter_runs(
    data: bytes, window: int, width: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield (start, end, bucket, may_repeat) for each run of up to `width` suffixes in one bucket.

    A window has `width` overlapping k-grams, and its bucket is their minimum hash (the minimizer).
    A run is flagged `may_repeat` (the `loops` column) if that hash occurs more than once in the
    text, which is always the case when two of the run's windows are identical.
    """
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), window - width + 1).view(
        np.int64
    )
    buckets = sliding_minimum(hashes, width)
    boundaries = (np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist()
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = set(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]].tolist()
    )
    for start, end in pairwise([0, *boundaries, len(buckets)]):
        bucket = int(buckets[start])
        for offset in range(start, end, width):
            yield offset, min(offset + width, end), bucket, bucket in duplicate_hashes


def _sort_buckets(runs: Iterator[tuple], window: int) -> Iterator[tuple]:
    """Sort the suffixes and yield each run's duplicate spans. Runs must be sorted by bucket."""
    buckets = (list(group) for _, group in groupby(runs, itemgetter(0)))
    for batch in batch_by_size(
        buckets, BYTES_PER_SORT, lambda rows: sum(len(x[-1]) for x in rows)
    ):
        bucket_ids, run_ids, copies, run_data = zip(*chain.from_iterable(batch))
        # A separator byte after each run stops spans of adjacent runs from merging.
        data = b"\0".join(run_data) + b"\0"
        sizes = np.array([len(run) + 1 for run in run_data])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        suffixes = np.flatnonzero(ranges_to_mask(len(data), starts, ends - window))
        suffix_to_run = np.repeat(np.arange(len(run_data)), sizes - window)

        groups = rank_suffix_groups(
            data, suffixes, np.array(bucket_ids)[suffix_to_run], window
        )
        weights = np.bincount(groups, np.array(copies)[suffix_to_run])
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffixes] = weights[groups] > 1

        spans = mask_to_ranges(is_duplicate)
        span_to_run = np.searchsorted(ends, [start for start, _ in spans], "right")
        for run_idx, base, (start, end) in zip(
            span_to_run.tolist(), starts[span_to_run].tolist(), spans
        ):
            yield run_ids[run_idx], start - base, end - base + window - 1


def rank_suffix_groups(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Radix-sort each bucket's suffixes on their first `depth` bytes and return their dense ranks.

    The suffixes of a bucket must be contiguous. Each pass reads one digit of every suffix that is
    still tied, and reorders only the groups in which the digits differ.
    """
    digit_view = np.ndarray(
        len(data), f">u{DIGIT_BYTES}", data + bytes(DIGIT_BYTES), strides=(1,)
    )
    order = np.arange(len(suffixes))
    is_group_start = np.append(True, buckets[1:] != buckets[:-1])
    tied = order.copy()
    positions = suffixes
    is_start = is_group_start.copy()

    for offset in range(0, depth, DIGIT_BYTES):
        digits = digit_view[positions + offset] >> np.uint64(
            8 * max(0, offset + DIGIT_BYTES - depth)
        )
        differs = (digits[1:] != digits[:-1]) & ~is_start[1:]
        if not differs.any():
            continue
        group_ids = np.cumsum(is_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][differs]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        order[tied[to_sort]], digits[to_sort] = (
            order[tied[sorted_idx]],
            digits[sorted_idx],
        )

        is_start[1:] |= digits[1:] != digits[:-1]
        is_group_start[tied] = is_start
        is_singleton = is_start & np.append(is_start[1:], True)
        tied = tied[~is_singleton]
        is_start = is_start[~is_singleton]
        positions = suffixes[order[tied]]

    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_group_start) - 1
    return ranks


def _remove_spans(data: bytes, edges: Sequence[int] | None) -> tuple:
    """Remove spans from a text. `edges` is a flat list of alternating start and end offsets."""
    merged = []
    for start, end in sorted(zip(edges[::2], edges[1::2])) if edges else []:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    gaps = pairwise([(0, 0), *merged, (len(data), len(data))])
    kept_bytes = b"".join(
        data[gap_start:gap_end] for (_, gap_start), (gap_end, _) in gaps
    )
    return len(data) - len(kept_bytes), merged, kept_bytes
