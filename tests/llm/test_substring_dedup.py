"""Tests for removing repeated word sequences using difference-cover anchors."""

import random

import duckdb
import pytest

from tallyhouse.llm import queries, sql, substring_dedup
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.substring_dedup import COVERS, remove_repeated_words
from tallyhouse.session import settings
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, assert_results_equal, collect_rows


def assert_matches_brute_force(spark, rows, window):
    actual = collect_rows(remove_repeated_words(documents(spark, rows), window))
    expected = brute_force.without_repeated_words(rows, window)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("period", "cover"), COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_keeps_first_occurrence(spark):
    rows = [(2, "x a\tb  c y"), (1, "a b c"), (3, "z z z z z"), (4, "A b c")]
    result_df = remove_repeated_words(documents(spark, rows), window=3)
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "kept_text"),
        [(1, 0, "a b c"), (2, 3, "x y"), (3, 4, "z"), (4, 0, "A b c")],
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 20)


def test_row_duplicated_across_partitions_does_not_match_itself(spark):
    docs_df = documents(spark, [(1, generate_text(1, 40))])
    assert_rows_equal(
        remove_repeated_words(docs_df.union(docs_df)).select("n_removed"), [(0,), (0,)]
    )


def test_finds_window_length_match_at_every_offset_pair(spark):
    texts = []
    for case in range(2 * 13 * 13):
        passage = generate_text(case, 19 + case // (13 * 13))
        for offset in divmod(case % (13 * 13), 13):
            texts.append(
                " ".join([*(f"{len(texts)}/{n}" for n in range(offset)), passage])
            )
    rows = list(enumerate(texts))
    assert (
        sum(row[2] for row in brute_force.without_repeated_words(rows, 20))
        == 13 * 13 * 20
    )
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize("window", [1, 11])
def test_handles_frequent_sequences_across_many_blocks(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "ENTRIES_PER_BLOCK", 100)
    rng = random.Random(window)
    rows = [
        (n * 37 % 101, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for n in range(90)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_brute_force(spark, rows, window)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, sample_dir, "documents").toArrow()
        )
        expected = connection.sql(sql.REPEATED_WORDS_SQL).to_arrow_table()
    assert_results_equal(queries.repeated_words(spark, sample_dir), expected)
