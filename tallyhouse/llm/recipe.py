"""Corpus preparation settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import Margin
from tallyhouse.llm.quality import QualityModel, train_quality_model

QUALITY_THRESHOLD = 0.3
FOLDS = 5

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

TOPICS = 8
TOKEN_BUDGET = 0.6

SHARD_WEIGHTS = (1.0,) * 40


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold. Null IDs are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier for `labels.quality` on the documents outside the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(
        read_table(spark, data_dir, "documents"),
        labels.select("doc_id", F.col("quality").alias("label")),
    )


def mixture_margins(topic: str | Column) -> list[Margin]:
    """Return margins that keep topic shares, slightly boost rare languages and balance sources."""
    return [Margin(topic), Margin("lang", exponent=0.9), Margin("source", exponent=0.0)]
