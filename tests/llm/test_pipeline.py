"""Per-stage and end-to-end tests for the corpus pipeline."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.recipe import read_table
from tallyhouse.sources import scratch
from tallyhouse.sources.scratch import materialise
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_results_equal, simulate_executor_loss, collect_rows


def spelling(text):
    return " ".join(re.findall(r"\w+", text.casefold()))


def test_each_stage_processes_previous_stage_output(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def instrument_stage(stage):
        def wrapper(spark, docs_df, sf_dir):
            stage_inputs.append(dict(collect_rows(docs_df.select("doc_id", "text"))))
            result_df = stage(spark, docs_df, sf_dir)
            simulate_executor_loss(spark)
            return result_df

        return wrapper

    stages = [(name, instrument_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result_df = corpus_pipeline.run(spark, sample_dir)
    raw, filtered, deduplicated, decontaminated, sampled = stage_inputs

    labels = read_table(spark, sample_dir, "labels").collect()
    assert all(row.doc_id in filtered for row in labels if row.quality == 1)
    low_quality_retained = [
        row.doc_id in filtered for row in labels if row.quality == 0
    ]
    assert sum(low_quality_retained) <= 0.05 * len(low_quality_retained)
    assert set(deduplicated) == {
        canonical_id
        for _, _, canonical_id in brute_force.near_copies(list(filtered.items()))
    }
    items = [
        spelling(row.text)
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    normalized_texts = {doc_id: spelling(text) for doc_id, text in deduplicated.items()}
    assert set(decontaminated) == {
        doc_id
        for doc_id, text in normalized_texts.items()
        if not any(item in text for item in items)
    }
    assert (
        set(sampled)
        < set(decontaminated)
        < set(deduplicated)
        < set(filtered)
        < set(raw)
    )

    source_df = read_table(spark, sample_dir, "documents")
    assert result_df.columns == [*source_df.columns, "shard", "slot"]
    assert_results_equal(
        result_df.select(source_df.columns),
        source_df.filter(F.col("doc_id").isin(*sampled)),
    )


def test_deletes_intermediate_output_after_next_stage_is_materialised(
    spark, small_dir, tmp_path, monkeypatch
):
    def list_stage_outputs():
        return [folder.name.partition("-")[0] for folder in tmp_path.iterdir()]

    def stub_stage(spark, docs_df, sf_dir):
        snapshots.append(list_stage_outputs())
        return docs_df

    snapshots = []
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, stub_stage) for name in "abcd"]
    )
    result_df = corpus_pipeline.run(spark, small_dir)
    assert [*snapshots, list_stage_outputs()] == [[], ["a"], ["b"], ["c"], ["d"]]
    assert_results_equal(result_df, read_table(spark, small_dir, "documents"))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_do_not_modify_edge_case_rows(spark, small_dir, rows):
    nullable_value = F.when(F.col("doc_id") % 2 == 0, "known")
    docs_df = documents(spark, rows).withColumns(
        {"lang": nullable_value, "source": nullable_value}
    )
    *filter_stages, (_, shard_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialise(stage(spark, docs_df, small_dir), name)
        assert filtered_df.columns == docs_df.columns
        assert set(collect_rows(filtered_df)) <= set(collect_rows(docs_df))
        docs_df = filtered_df
    assert shard_stage(spark, docs_df, small_dir).count() == docs_df.count()
    assert docs_df.isEmpty() == (not rows)
