"""Tests for benchmark decontamination using greedy string tiling."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    greedy_string_tiling,
)
from tallyhouse.llm.recipe import read_table
from tallyhouse.session import settings
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows

TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=30)
BENCHMARK_WORDS = generate_text(100, 40).split()


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def join_with_filler(*passages):
    return " filler ".join(" ".join(passage) for passage in passages)


@example_settings(database=None, deadline=None, max_examples=300)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_tiling_matches_brute_force(item, doc, min_tile):
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_tile
    )
    assert actual == brute_force.tiles(item, doc, min_tile)


def test_flags_reordered_passages_but_not_short_fragments(spark):
    rows = [
        (1, f"{generate_text(1, 30)} {' '.join(BENCHMARK_WORDS).upper()}!"),
        (
            2,
            join_with_filler(
                BENCHMARK_WORDS[30:], BENCHMARK_WORDS[10:30], BENCHMARK_WORDS[:10]
            ),
        ),
        (3, join_with_filler(BENCHMARK_WORDS[20:36], BENCHMARK_WORDS[:4])),
        (4, join_with_filler(BENCHMARK_WORDS[:19])),
        (5, join_with_filler(*[BENCHMARK_WORDS[:10]] * 9)),
        (
            6,
            join_with_filler(
                *[BENCHMARK_WORDS[start : start + 3] for start in range(38)]
            ),
        ),
    ]
    benchmark_df = benchmark(
        spark,
        [
            (8, " ".join(BENCHMARK_WORDS)),
            (7, "  ".join(BENCHMARK_WORDS)),
            (9, generate_text(1, 50)),
        ],
    )
    flagged_df = flag_contamination(documents(spark, rows), benchmark_df)
    assert_rows_equal(
        flagged_df.select("doc_id", "contaminated", "n_items", "item_id", "coverage"),
        [(1, True, 2, 7, 1.0), (2, True, 1, 7, 1.0), (3, True, 1, 7, 0.5)]
        + [(doc_id, False, 0, None, None) for doc_id in (4, 5, 6)],
    )
    assert flagged_df.filter("doc_id = 2").first().tiles == [
        (0, 32, 10),
        (10, 11, 20),
        (30, 0, 10),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(7, 80)),
        (4, "la " * 30),
    ]
    items += [(5, generate_text(6, 80))] * 2
    docs_df = documents(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    contaminated_texts = [generate_text(6, 80), generate_text(7, 80), "la " * 400]
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in make_edge_case_rows() if row[1] not in contaminated_texts],
    )


def test_no_false_negatives_with_templated_items_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", range(1, 2))
    short_prefix = generate_text(200, 9)
    long_prefix = generate_text(201, 15)
    items = [(n, f"{short_prefix} {generate_text(n, 11)}") for n in range(20)]
    items += [(n, f"{long_prefix} {generate_text(n, 5)}") for n in range(20, 40)]
    rows = [
        (1, short_prefix),
        (2, f"{generate_text(3, 11).split(' ', 7)[-1]} and {short_prefix}"),
        (3, long_prefix),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        flagged_df = flag_contamination(documents(spark, rows), benchmark(spark, items))
        assert_rows_equal(
            flagged_df.select("doc_id", "n_items", "item_id", "coverage"),
            [(1, 0, None, None), (2, 1, 3, 0.65), (3, 20, 20, 0.75)],
        )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_handles_empty_input(spark, rows, items):
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(clean_df.select("doc_id", "text"), rows)


def test_query_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    def load_normalized_texts(table, id_col):
        rows = collect_rows(read_table(spark, sample_dir, table).select(id_col, "text"))
        return {
            row_id: " ".join(re.findall(r"\w+", text.casefold()))
            for row_id, text in rows
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    docs = load_normalized_texts("documents", "doc_id").items()
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    flagged_df = queries.benchmark_contamination(spark, sample_dir)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(flagged_df.select("doc_id", "contaminated"), expected)
