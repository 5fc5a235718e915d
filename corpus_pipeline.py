"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard it.

Every stage takes the Spark session, the output of the previous stage, and the directory of the
corpus tables. All stages but the last only filter rows. Null texts are treated as empty, extra
columns are passed through, and an empty input produces an empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import sample_mixture, vocabulary_topic
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_session,
    choose_shuffle_partitions,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialise, temporary_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels."""
    return recipe.build_quality_model(spark, sf_dir).keep_good(
        docs, recipe.QUALITY_THRESHOLD
    )


def keep_one_per_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    margins = recipe.mixture_margins(vocabulary_topic(recipe.TOPICS))
    return sample_mixture(docs, margins, recipe.TOKEN_BUDGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, overwriting any existing columns with those names."""
    return assign_shards(docs, recipe.SHARD_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_near_copy),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materialising each output in the shared scratch directory.

    Each output is deleted once the next is written, so at most two copies of the corpus are stored.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    temporary_table(stage(spark, docs, sf_dir), name)
                )
        return materialise(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline on the input directory given on the command line and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    corpus = Folder(spark, f"{args.input_dir}/documents.parquet")
    spark.conf.set(
        SHUFFLE_PARTITIONS_KEY, choose_shuffle_partitions(spark, corpus.size)
    )
    write_shards(run(spark, args.input_dir), args.output_dir)


if __name__ == "__main__":
    main()
