"""Tests for near-duplicate detection using SimHash."""

import random

import pytest

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tallyhouse.session import settings
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows


def signed(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def make_clustered_fingerprints(seed, max_flips):
    """Generate base fingerprints plus variants within `max_flips` bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_flips))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([2, 500])])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return list(map(signed, fingerprints))


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(3, 512), (3, 30), (1, 4), (4, 512), (0, 4)]
)
def test_connected_components_match_all_pairs_clustering(spark, distance, max_bucket):
    fingerprints = make_clustered_fingerprints(distance, distance + 2)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, distance, max_bucket))
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.cluster_fingerprints(fingerprints, distance)


def test_bucket_yields_spanning_tree_instead_of_all_pairs():
    assert len(list(simhash._spanning_forest([1 << bit for bit in range(60)], 3))) == 59


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    expected = [
        (doc_id, signed(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force.near_copies(rows)
    ]
    assert_rows_equal(find_near_duplicates(documents(spark, rows)), expected)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    body = generate_text(1, 3000)
    rows = [(n, f"{body} edit{n}") for n in range(5, 300)] + [(None, body)]
    rows += [
        (1, generate_text(2, 50)),
        (1, generate_text(2, 50)),
        (2, None),
        (3, ""),
        (None, generate_text(3, 50)),
    ]
    docs_df = documents(spark, rows)
    with settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.columns == docs_df.columns
        assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (2,), (5,), (None,)])


def test_heavily_repeated_row_is_kept_once_unless_near_duplicate(spark):
    rows = [(1, generate_text(1, 50)), (4, generate_text(3, 50))] + [
        (2, generate_text(1, 50)),
        (3, generate_text(2, 50)),
    ] * 1000
    with settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(documents(spark, rows).repartition(5))
        assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (3,), (4,)])


def test_dropping_few_duplicates_does_not_shuffle_text(spark, small_dir):
    deduplicated_df = drop_near_duplicates(read_table(spark, small_dir, "documents"))
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force.near_copies(rows)
    ]
    assert_rows_equal(queries.near_copies(spark, sample_dir), expected)
