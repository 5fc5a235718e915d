"""Tests for shard assignment using rendezvous hashing."""

from collections import Counter, defaultdict
from math import log
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tallyhouse.session import settings
from tests.llm.corpus import DOCS_SCHEMA, documents, make_edge_case_rows
from tests.support import assert_rows_equal, make_df, collect_rows

WEIGHTS = [1, 2, 0, 5]


def expected_shard(doc_id, weights):
    seed = 42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
    hashes = [
        xxhash.xxh64_intdigest(n.to_bytes(4, "little"), seed)
        for n in range(len(weights))
    ]
    scores = [
        -weight / log(((h >> 12) + 0.5) / 2**52) for weight, h in zip(weights, hashes)
    ]
    return scores.index(max(scores))


def assert_contiguous_positions(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_rows(spark):
    layouts = [WEIGHTS, [*WEIGHTS, 2], [1, 0, 0, 5]]
    rows = collect_rows(
        spark.range(40_000).select(
            [rendezvous_shard(F.col("id"), weights) for weights in layouts]
        )
    )
    shard_sizes = Counter(shard for shard, _, _ in rows)
    assert [shard_sizes[shard] / 5_000 for shard in range(4)] == pytest.approx(
        WEIGHTS, rel=0.05
    )
    assert all(after_add in (shard, 4) for shard, after_add, _ in rows)
    assert all(
        (after_remove == shard) == (shard != 1) for shard, _, after_remove in rows
    )
    assert sum(after_add == 4 for _, after_add, _ in rows) == pytest.approx(
        8_000, rel=0.05
    )


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(documents(spark, []), weights)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    sharded_df = assign_shards(documents(spark, rows), WEIGHTS)
    expected = [(*row, "extra", expected_shard(row[0], WEIGHTS)) for row in rows]
    assert_rows_equal(sharded_df.select("doc_id", "text", "key", "shard"), expected)
    assert_contiguous_positions(sharded_df)


def test_slots_are_independent_of_partitioning_and_written_in_order(spark, tmp_path):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(n if n % 3 else None, f"text {n}") for n in range(900)]
    )
    sharded_df = assign_shards(docs_df, WEIGHTS)
    expected = collect_rows(sharded_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(assign_shards(docs_df.repartition(5), WEIGHTS), expected)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    second_part_df = spark.read.parquet(str(tmp_path / "shards/shard=3/part=1"))
    assert collect_rows(second_part_df.select("slot")) == [
        (slot,) for slot in range(100, 200)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "key")
        + tuple(expected_shard(doc_id, [1] * num_shards) for num_shards in (40, 41))
        for doc_id, text in rows
    ]
    sharded_df = queries.shard_placement(spark, sample_dir)
    assert_rows_equal(sharded_df.drop("slot"), expected)
    assert_contiguous_positions(sharded_df)
