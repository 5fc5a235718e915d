"""Tests for the document quality classifier."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality, queries, recipe
from tallyhouse.llm.quality import (
    FeatureConfig,
    FtrlConfig,
    QualityModel,
    train_quality_model,
)
from tallyhouse.llm.recipe import read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, make_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_corrupted_text(seed):
    """Return deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, 40).replace(" ", "### ")


def examples(spark):
    rows = [
        (n, generate_text(n, 40) if n % 2 else generate_corrupted_text(n))
        for n in range(100, 160)
    ]
    return rows, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n, _ in rows])


def test_ftrl_update_matches_published_formula():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=0.5)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.2]), label=1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.1], [0.25, 0, 0.01]]))
    assert ftrl.weights(*state) == pytest.approx([0.3 / 3.5, 0, 0])


def test_features_cover_full_text_and_have_unit_norm():
    body = generate_text(1, 30_000).encode()
    (indices, values), (extended_indices, _) = FeatureConfig(24).of(
        body
    ), FeatureConfig(24).of(body + b" ending")
    assert len(extended_indices) == len(indices) + 2
    assert np.linalg.norm(values[:-1]) == pytest.approx(1, abs=1e-3)


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    rows, labels_df = examples(spark)
    edge_case_labels_df = make_df(
        spark, LABELS_SCHEMA, [(None, 1), (1, 1), (4, None), (5, 7), (10, 1), (10, 1)]
    )
    model = train_quality_model(
        documents(spark, rows + make_edge_case_rows()),
        labels_df.union(edge_case_labels_df),
    )
    scores = collect_rows(
        model.score(documents(spark, make_edge_case_rows())).select("text", "score")
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]

    docs_df = documents(
        spark, [(1, generate_text(1, 60)), (2, generate_corrupted_text(2))]
    )
    filtered_df = model.keep_good(docs_df)
    assert_rows_equal(filtered_df, collect_rows(docs_df.filter("doc_id = 1")))


def test_sharded_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 10)
    rows, labels_df = examples(spark)
    input_dfs = documents(spark, rows), documents(
        spark, rows[::-1] + rows[:9]
    ).repartition(3)
    first_model, second_model = (
        train_quality_model(docs_df, labels_df, max_examples=40)
        for docs_df in input_dfs
    )
    assert np.array_equal(first_model.weights, second_model.weights)
    predictions_df = first_model.score(input_dfs[0]).select("doc_id", "predicted")
    assert_rows_equal(predictions_df, collect_rows(labels_df))


def test_save_and_load_preserve_scores(spark, tmp_path):
    rows, labels_df = examples(spark)
    docs_df = documents(spark, rows)
    path = str(tmp_path / "model")
    model = train_quality_model(
        docs_df, labels_df, features=FeatureConfig(bits=12, ngrams=3)
    )
    model.save(spark, path)
    assert_rows_equal(
        QualityModel.load(spark, path).score(docs_df),
        collect_rows(model.score(docs_df)),
    )


def test_empty_training_set_scores_one_half(spark):
    model = train_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert_rows_equal(
        model.score(documents(spark, [(1, "a")])).select("score", "predicted"),
        [(0.5, 1)],
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    rows = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, monkeypatch):
    def read_with_flipped_labels(spark, data_dir, table):
        df = read_table(spark, data_dir, table)
        flipped_label = F.when(recipe.is_held_out(), 1 - F.col("quality")).otherwise(
            F.col("quality")
        )
        return df.withColumn("quality", flipped_label) if table == "labels" else df

    baseline_model = recipe.build_quality_model(spark, small_dir)
    monkeypatch.setattr(recipe, "read_table", read_with_flipped_labels)
    assert np.array_equal(
        recipe.build_quality_model(spark, small_dir).weights, baseline_model.weights
    )
