"""Tests for exact deduplication using content-defined chunking."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import exact_dedup, queries, sql
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.recipe import read_table
from tallyhouse.session import settings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, assert_results_equal, make_df, collect_rows


def run_reference_sql(docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        return connection.sql(sql.EXACT_DUPLICATES_SQL).to_arrow_table()


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab c"),
        (2, "a  b\tc"),
        (3, "a b\n\nc"),
        (4, "abC"),
        (5, None),
        (6, " "),
    ]
    duplicates_df = find_exact_duplicates(documents(spark, rows))
    assert_rows_equal(
        duplicates_df.select("doc_id", "keep_id", "group_size", "kept"),
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
        ],
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_reference_sql(spark, rows):
    docs_df = documents(spark, rows)
    assert_results_equal(
        find_exact_duplicates(docs_df).drop("n_chunks"), run_reference_sql(docs_df)
    )


def test_widens_colliding_ids_and_does_not_split_skewed_group(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(n, f"text {n if n % 3 else 0}") for n in range(900)]
    )
    assert exact_dedup.find_collision_free_id_bytes(docs_df, 1) > 1
    with settings(spark, NO_BROADCAST_CONF):
        assert_results_equal(
            find_exact_duplicates(docs_df, id_bytes=1).drop("n_chunks"),
            run_reference_sql(docs_df),
        )


def test_rejects_zero_id_bytes(spark):
    with pytest.raises(ValueError, match="id_bytes"):
        find_exact_duplicates(documents(spark, []), id_bytes=0)


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    body = generate_text(1, 20_000).replace(" ", "")
    texts = [body, "inserted" + body, "x" * 20_000]
    docs_df = make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).orderBy("doc_id")
    doc_chunks = [
        chunks
        for [chunks] in collect_rows(docs_df.select(exact_dedup.chunks(F.col("text"))))
    ]
    assert list(map("".join, doc_chunks)) == texts
    assert len(doc_chunks[0]) > 50
    assert len(set(doc_chunks[1]) - set(doc_chunks[0])) <= 2
    assert max(map(len, doc_chunks[2])) == exact_dedup.MAX_CHUNK_CHARS


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(read_table(spark, sample_dir, "documents"))
    assert_results_equal(queries.exact_copies(spark, sample_dir), expected)
