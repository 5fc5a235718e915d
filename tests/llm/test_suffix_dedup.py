"""Tests for removing repeated byte strings using a depth-limited radix sort."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, suffix_dedup
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.suffix_dedup import rank_suffix_groups, remove_repeated_bytes
from tallyhouse.session import settings
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, collect_rows


def assert_matches_brute_force(spark, rows, window, **options):
    actual = collect_rows(
        remove_repeated_bytes(documents(spark, rows), window, **options)
    )
    expected = brute_force.without_repeated_bytes(rows, window)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@example_settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 9]), min_size=30),
    st.integers(1, 30),
)
def test_ranks_suffixes_by_bucket_and_depth_limited_prefix(chunks, depth):
    data = b"".join(chunks)
    suffixes = np.arange(len(data) - depth + 1)
    buckets = suffixes // 40
    keys = [
        (bucket, data[start : start + depth])
        for bucket, start in zip(buckets, suffixes)
    ]
    ranks = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    assert rank_suffix_groups(data, suffixes, buckets, depth).tolist() == [
        ranks[key] for key in keys
    ]


def test_removes_all_occurrences_and_respects_document_boundaries(spark):
    rows = [
        (1, "xxabcdyy"),
        (2, "abcdz"),
        (3, "12"),
        (4, "34"),
        (5, "1234"),
        (6, "qqqqq"),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), window=4)
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "kept"),
        [
            (1, 4, b"xxyy"),
            (2, 4, b"z"),
            (3, 0, b"12"),
            (4, 0, b"34"),
            (5, 0, b"1234"),
            (6, 5, b""),
        ],
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("window", [1, 13])
def test_random_two_letter_text_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    assert_matches_brute_force(spark, [*rows, (60, "c")], window)


def test_oversized_buckets_are_split_down_to_single_windows(spark, monkeypatch):
    widths = []
    original_repeated_spans = suffix_dedup._repeated_spans

    def spy_repeated_spans(texts, window, width, max_bucket_runs):
        widths.append(width)
        return original_repeated_spans(texts, window, width, max_bucket_runs)

    monkeypatch.setattr(suffix_dedup, "_repeated_spans", spy_repeated_spans)
    passage = generate_text(0, 100)
    rows = [
        (n, generate_text(n, 40) + passage[: 330 + n] + generate_text(100 + n, 40))
        for n in range(1, 80)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_brute_force(spark, rows, 400, max_bucket_runs=3)
    assert widths == [250, 15, 1]


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*leading_fields, len(spans), sha256(remaining_bytes).hexdigest())
        for *leading_fields, spans, remaining_bytes in brute_force.without_repeated_bytes(
            rows, 400
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, small_dir), expected)
