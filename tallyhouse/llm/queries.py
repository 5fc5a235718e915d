"""Queries that run each operator on a full table and return one compact row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.documents import text_bytes
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.mixing import calibrate, vocabulary_topic, word_count
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.sharding import assign_shards, rendezvous_shard
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeated_words
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.sources.scratch import materialise, new_scratch_path

# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the row to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "n_chunks"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, with the best-covered item."""
    docs = read_table(spark, sf_dir, "documents")
    flagged = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), window=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    model = recipe.build_quality_model(spark, sf_dir)
    scored = model.score(
        read_table(spark, sf_dir, "documents"), recipe.QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing all previously seen 20-word sequences."""
    return remove_repeated_words(
        read_table(spark, sf_dir, "documents"), window=20
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives with deduplicated payloads."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    return resolve_revisits(read_archives(spark, path).drop("payload", "url")).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is selected."""
    profiles = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        vocabulary_topic(recipe.TOPICS).alias("topic"),
        word_count().cast("long").alias("n_tokens"),
    )
    margins = recipe.mixture_margins("topic")
    profiles = materialise(profiles, "profiles")
    return calibrate(profiles, margins, recipe.TOKEN_BUDGET, tokens=F.col("n_tokens"))


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, recipe.SHARD_WEIGHTS, checksum=F.col("text_crc32"))
    rebalanced_shard = rendezvous_shard(F.col("doc_id"), [*recipe.SHARD_WEIGHTS, 1.0])
    return sharded.withColumn("grown_shard", rebalanced_shard)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
