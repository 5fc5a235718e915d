"""Shard assignment by weighted rendezvous hashing, using native Spark expressions.

Each (record, shard) pair is scored by its hash, scaled by the shard's weight, and the record goes
to the highest-scoring shard. Scores are independent across shards, so adding a shard or increasing
its weight only moves records into that shard, and removing one only moves that shard's records.
"""

from collections.abc import Sequence
from math import ceil, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_bytes, hash_uniform, pack_row
from tallyhouse.session import get_shuffle_partitions

BLOCKS_PER_PARTITION = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for `key`. Shard `i` gets a share of keys proportional to `weights[i]`.

    Keys are hashed as strings, so their type does not matter, and null is treated as a regular key.
    A weight of zero disables a shard without renumbering the others.
    """
    if not any(weights) or not all(0 <= weight < inf for weight in weights):
        raise ValueError("weights must be finite, not negative, and not all zero")

    def score_shard(weight: Column, shard: Column) -> Column:
        score = -weight / F.log(hash_uniform(key.cast("string"), shard))
        return F.struct(score.alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], checksum: Column | None = None
) -> DataFrame:
    """Add each row's `shard`, based only on `doc_id` and `weights`, and its `slot` in that shard.

    Slots are consecutive from 0, in a deterministic pseudorandom order given by a hash of the ID
    and `checksum`. The checksum defaults to the CRC-32 of the text, with null treated as empty.
    Duplicate rows get adjacent slots, and all rows with a null ID go to the same shard.

    To avoid numbering a whole shard in one task, each shard is split into blocks by that hash. A
    row's slot is its position within its block plus the total size of the preceding blocks.
    """
    rows = docs.select(
        pack_row(docs, "shard", "slot"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        F.struct(
            "doc_id", F.crc32(text_bytes()) if checksum is None else checksum
        ).alias("key"),
    )
    num_blocks = ceil(
        BLOCKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession) / len(weights)
    )
    rows = rows.withColumn("lot", hash_uniform("key"))
    rows = rows.withColumn("block", F.floor(F.col("lot") * num_blocks))

    # One row per (shard, block), so the window and broadcast sizes are bounded by configuration.
    block_sizes = rows.groupBy("shard", "block").count()
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("count")
    offsets = block_sizes.select("shard", "block", block_offset.alias("offset"))

    position = (
        F.row_number().over(Window.partitionBy("shard", "block").orderBy("lot", "key"))
        - 1
    )
    return (
        rows.withColumn("place", position)
        .join(F.broadcast(offsets), ["shard", "block"], "left")
        .select("row.*", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as `shard=<n>/part=<m>`, sorted by slot."""
    parts = sharded_docs.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
