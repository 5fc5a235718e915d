"""Tests for data mixing using iterative proportional fitting."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, recipe
from tallyhouse.llm.mixing import Margin, calibrate, sample_mixture, vocabulary_topic
from tallyhouse.session import settings
from tests.llm.corpus import NO_BROADCAST_CONF, documents, make_edge_case_rows
from tests.support import assert_rows_equal, make_df, collect_rows

PROFILES_SCHEMA = "doc_id bigint, source string, lang string, topic int, n bigint"


def compute_shares(df, group_col, value_col):
    sums = dict(collect_rows(df.groupBy(group_col).agg(F.sum(value_col))))
    return {group: subtotal / sum(sums.values()) for group, subtotal in sums.items()}


def test_probabilities_match_dense_raking_reference(spark):
    tokens = np.random.default_rng(1).integers(500, 1500, (3, 2, 2))
    targets = [
        np.array(weights) for weights in ([0.5, 0.3, 0.2], [0.3, 0.7], [0.6, 0.4])
    ]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        target_tokens = np.expand_dims(targets[axis], other_axes) * 0.2 * tokens.sum()
        fitted *= target_tokens / fitted.sum(other_axes, keepdims=True)

    cells = list(product(range(3), range(2), range(2)))
    rows = [
        (n, str(source), str(lang), topic, int(tokens[source, lang, topic]))
        for n, (source, lang, topic) in enumerate(cells)
    ]
    margins = [
        Margin(column, {str(value): 7 * weight for value, weight in enumerate(weights)})
        for column, weights in zip(["source", "lang", "topic"], targets)
    ]
    calibrated_df = calibrate(
        make_df(spark, PROFILES_SCHEMA, rows), margins, 0.2, F.col("n")
    ).orderBy("doc_id")
    actual = [row.probability for row in calibrated_df.collect()]
    assert actual == pytest.approx((fitted / tokens).ravel(), rel=2e-3)


def test_fully_samples_scarce_source_and_excludes_unweighted_source(spark):
    sizes = {"big": 900, "scarce": 10, "unwanted": 40, None: 50, "hollow": None}
    rows = [
        (n, source, None, None, size) for n, (source, size) in enumerate(sizes.items())
    ]
    weights = {"big": 5, "scarce": 4, None: 1, "absent": 9, "hollow": 9}
    calibrated_df = calibrate(
        make_df(spark, PROFILES_SCHEMA, rows),
        [Margin("source", weights)],
        0.18,
        F.col("n"),
    )
    assert dict(
        collect_rows(calibrated_df.select("source", "probability"))
    ) == pytest.approx(
        {"big": 0.1, "scarce": 1, "unwanted": 0, None: 0.36, "hollow": 0}
    )


def test_sample_meets_target_shares_with_skewed_source(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 4).cast("string")
    )
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    tokens = F.col("doc_id") % 50
    with settings(spark, NO_BROADCAST_CONF):
        sample_df = sample_mixture(docs_df, [Margin("source", exponent=0)], 0.5, tokens)
        assert list(
            compute_shares(sample_df, "source", tokens).values()
        ) == pytest.approx([0.2] * 5, abs=0.01)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_natural_shares_with_full_budget_keep_all_rows(spark, rows):
    docs_df = documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") > 5, "web")
    )
    margins = [Margin("source"), Margin(vocabulary_topic(3))]
    assert_rows_equal(sample_mixture(docs_df, margins, 1.0), collect_rows(docs_df))


def test_query_meets_all_three_margins(spark, large_dir):
    mixture_df = queries.source_mixture(spark, large_dir)
    expected_tokens = F.col("n_tokens") * F.col("probability")
    for margin in recipe.mixture_margins("topic"):
        natural_shares = compute_shares(mixture_df, margin.column, "n_tokens")
        total = sum(share**margin.exponent for share in natural_shares.values())
        target_shares = {
            value: share**margin.exponent / total
            for value, share in natural_shares.items()
        }
        assert compute_shares(
            mixture_df, margin.column, expected_tokens
        ) == pytest.approx(target_shares, abs=1e-3)
    sampled_share = compute_shares(mixture_df, "selected", "n_tokens")[True]
    assert sampled_share == pytest.approx(recipe.TOKEN_BUDGET, abs=0.03)
