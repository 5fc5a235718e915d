"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. Masking that bit makes the two segments equal. Each fingerprint
is therefore indexed under every single-bit wildcard variant of every segment. Fingerprints with the
same signature form a bucket of candidates, whose exact distances are then verified.

Identical fingerprints are indexed once. A bucket too large for one task is split recursively on the
bits outside its segment. Each bucket emits only a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.documents import document_key, text_bytes, pack_row
from tallyhouse.llm.tasks import batched_udf, map_partitions
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialise, temporary_table

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` (a signed long) and `component_id`, the
    smallest ID in the connected component, or null if all of its IDs are null. Texts with no words
    have fingerprint zero, which is matched like any other. `max_bucket_size` only limits how many
    fingerprints are compared at once.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, max_bucket_size)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Keep the row with the smallest ID in each `find_near_duplicates` group, with all columns.

    Ties between rows with the same ID and text are broken arbitrarily. The lookup table holds only
    keys with rows to drop, so other texts are shuffled only if it is too large to broadcast.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, max_bucket_size)
    is_canonical = F.bool_or(F.col("key") == F.col("first.key")).alias("stays")
    key_stats = groups.groupBy("key").agg(is_canonical, F.count("*").alias("copies"))
    duplicate_keys = materialise(
        key_stats.filter("NOT stays OR copies > 1").drop("copies"), "near-copies"
    )

    rows = docs.select(document_key().alias("key"), pack_row(docs))
    deduplicated = salted_lookup(
        rows, duplicate_keys, ["key"], "left_anti", like=groups
    )
    if not (canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        exact_duplicates = salted_lookup(
            rows, canonical_keys, ["key"], "left_semi", like=groups
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash, the bitwise majority of the shingles' XXH64 hashes, as a signed integer.

    A bit is set only if it is set in more than half of the hashes. ASCII letters are lowercased,
    words are split on ASCII whitespace, and a text shorter than a shingle forms a single shingle.
    """
    words = data.lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 512
) -> DataFrame:
    """Return verified edges (`a`, `b`) between `fingerprint` values.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    members = fingerprints.select("fingerprint").distinct()
    members = members.withColumns({"scope": F.lit(0), "rest": F.col("fingerprint")})
    return _find_links(members, FINGERPRINT_BITS, max_distance, max_bucket_size)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `fingerprint` and canonical key and ID (`first`)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = batched_udf(partial(fingerprint, shingle_words=shingle_words), "long")
    rows = materialise(
        docs.select(
            document_key().alias("key"),
            "doc_id",
            simhash_udf(text_bytes()).alias("fingerprint"),
        ),
        "fingerprints",
    )
    components = connected_components(
        link_fingerprints(rows, max_distance, max_bucket_size)
    )
    doc_ref = F.struct("key", "doc_id")
    matched_fingerprints = (
        rows.groupBy("fingerprint")
        .agg(F.min(doc_ref).alias("first"), F.count("*").alias("copies"))
        .join(components.toDF("fingerprint", "label"), "fingerprint", "left")
        .filter((F.col("copies") > 1) | F.isnotnull("label"))
        .select(
            "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    with temporary_table(matched_fingerprints, "shared-fingerprints") as members:
        canonical_docs = members.groupBy("label").agg(F.min("first").alias("first"))
        groups = salted_lookup(members.drop("first"), canonical_docs, ["label"])
        groups = materialise(groups.drop("label"), "groups")
    grouped = salted_lookup(rows, groups, ["fingerprint"], "left")
    return grouped.withColumn("first", F.coalesce("first", doc_ref))


def _find_links(
    members: DataFrame, width: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Find edges between fingerprints in each `scope`, indexing the `width` bits left in `rest`."""
    num_segments = max_distance // 2 + 1
    index = _explode_signatures(members, width, num_segments)
    bucket_stats = index.groupBy("signature").agg(
        F.count("*").alias("size"),
        F.sum("hidden").alias("ones"),
        F.max("leads").alias("leads"),
    )
    # If all masked bits agree, the segments are equal and already match on their first variant.
    is_candidate = (F.col("size") > 1) & (
        F.col("leads") | F.col("ones").between(1, F.col("size") - 1)
    )
    # Never broadcast: buckets grow with the corpus, and Spark's estimate ignores exploded variants.
    buckets = (
        bucket_stats.filter(is_candidate)
        .select("signature", "size")
        .hint("shuffle_hash")
    )
    joined = lookup(
        index.select("signature", "fingerprint", "rest"), buckets, ["signature"]
    )

    with temporary_table(joined, "signature-buckets") as candidates:
        # With few or no bits outside the segment, a bucket has too few distinct members to split.
        is_oversized = (F.col("size") > max_bucket_size) & F.lit(
            width >= 4 * num_segments > 4
        )
        groups = (
            candidates.filter(~is_oversized)
            .groupBy("signature")
            .agg(F.collect_set("fingerprint"))
        )
        verify = partial(_verify_buckets, max_distance=max_distance)
        edges = map_partitions(groups, verify, "a long, b long")
        oversized = candidates.filter(is_oversized).withColumnRenamed(
            "signature", "scope"
        )
        if not oversized.isEmpty():
            remaining_width = width - width // num_segments
            edges = edges.union(
                _find_links(oversized, remaining_width, max_distance, max_bucket_size)
            )
        return materialise(edges, "links")


def _explode_signatures(members: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Explode each fingerprint into one row per wildcard bit.

    Each row has the `signature`, the masked bit's value (`hidden`), whether that bit is the first
    in its segment (`leads`), and the concatenated bits outside the segment (the new `rest`).
    """
    remaining_bits = F.col("rest")

    def extract_segment(low: int, high: int) -> Column:
        lower_bits = remaining_bits.bitwiseAND(_low_bits_mask(low))
        upper_bits = (
            F.shiftrightunsigned(remaining_bits, high)
            if high < FINGERPRINT_BITS
            else F.lit(0).cast("long")
        )
        return F.struct(
            F.lit(low).alias("low"),
            F.lit(high - low).alias("bits"),
            F.shiftrightunsigned(remaining_bits, low)
            .bitwiseAND(_low_bits_mask(high - low))
            .alias("value"),
            lower_bits.bitwiseOR(F.shiftleft(upper_bits, low)).alias("rest"),
        )

    boundaries = [width * i // num_segments for i in range(num_segments + 1)]
    segments = F.inline(
        F.array(*[extract_segment(low, high) for low, high in pairwise(boundaries)])
    )
    variant = F.expr("value & ~shiftleft(1L, wildcard)")
    return (
        # Repartition first: the input is small, but each row explodes into one row per bit.
        members.repartition(
            get_shuffle_partitions(members.sparkSession), "scope", "fingerprint"
        )
        .select("scope", "fingerprint", segments)
        .withColumn("wildcard", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)))
        .select(
            "fingerprint",
            "rest",
            F.xxhash64("scope", "low", "wildcard", variant).alias("signature"),
            F.getbit("value", "wildcard").alias("hidden"),
            (F.col("wildcard") == 0).alias("leads"),
        )
    )


def _low_bits_mask(num_bits: int) -> int:
    return -1 if num_bits == FINGERPRINT_BITS else 2**num_bits - 1


def _verify_buckets(
    buckets: Iterator[tuple], max_distance: int
) -> Iterator[tuple[int, int]]:
    for _, members in buckets:
        yield from _spanning_forest(sorted(members), max_distance)


def _spanning_forest(
    members: Sequence[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over pairs within Hamming distance `max_distance`."""
    unvisited, stack = np.array(members, np.int64), []
    while len(unvisited):
        if not stack:
            stack = [int(unvisited[0])]
            unvisited = unvisited[1:]
        current = stack.pop()
        is_neighbour = (
            np.bitwise_count((unvisited ^ current).view(np.uint64)) <= max_distance
        )
        neighbours = unvisited[is_neighbour].tolist()
        unvisited = unvisited[~is_neighbour]
        stack += neighbours
        yield from zip(repeat(current), neighbours)
