"""Tests that check distributed operators against their single-machine equivalents."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.clustering import fit_centroids, nearest_centroid
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.medians import exact_median
from tallyhouse.operators.ordering import add_row_ids
from tallyhouse.session import settings
from tests.support import assert_rows_equal, make_df, collect_rows


@pytest.mark.parametrize(
    ("row_key", "table_key"),
    [("1", "1L"), ("1.0D", "1"), ("'A' COLLATE UTF8_LCASE", "'a' COLLATE UTF8_LCASE")],
)
def test_lookup_follows_join_key_semantics(spark, row_key, table_key):
    df = spark.sql(f"SELECT * FROM VALUES (1, {row_key}), (2, NULL) AS rows(id, key)")
    lookup_df = spark.sql(
        f"SELECT * FROM VALUES ({table_key}, 'x'), (NULL, 'y') AS known(key, value)"
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["key"], "left").drop("key"), [(1, "x"), (2, None)]
    )


def test_row_ids_are_consecutive_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(50), rng.choice("abc")) for _ in range(600)] + [
        (7, "hot")
    ] * 300
    expected = [(row_id, *row) for row_id, row in enumerate(sorted(rows), start=1)]
    for num_partitions in (1, 5, 16):
        rng.shuffle(rows)
        shuffled_df = make_df(spark, "key int, text string", rows).repartition(
            num_partitions
        )
        assert_rows_equal(add_row_ids(shuffled_df, "id"), expected)


def test_add_row_ids_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=32).select(
        (F.col("id") < 0).alias("value")
    )
    partition_sizes_df = (
        add_row_ids(duplicates_df, "id").groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) <= 2000


@pytest.mark.parametrize("resolution", [1, 7, 50, 10_000])
def test_medians_are_exact_at_any_resolution(spark, resolution):
    rng = random.Random(resolution)
    groups = {
        n: [rng.randrange(-(10**9), 10**9) for _ in range(n)] for n in range(1, 130)
    }
    groups[None] = [int(rng.paretovariate(1)) for _ in range(20_001)]
    groups[-1] = [0] * 500 + [10**15] * 500
    groups[-2] = list(range(30_000))
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key int, value bigint", [*rows, (-3, None)]).repartition(13)
    assert_rows_equal(
        exact_median(df, ["key"], "value", resolution),
        [(key, len(group), statistics.median(group)) for key, group in groups.items()],
    )


def expected_components(edges):
    components = []
    for edge in ({a, b} for a, b in edges if a != b and None not in (a, b)):
        overlapping = [component for component in components if component & edge]
        components = [
            component for component in components if component not in overlapping
        ] + [edge.union(*overlapping)]
    return sorted(map(sorted, components))


def collect_components(labels_df):
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    return sorted(nodes for _, nodes in collect_rows(components_df))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="none"),
        pytest.param(
            [(1, 1), (2, None), (3, 4), (4, 3), (3, 4)], id="loops_nulls_and_repeats"
        ),
        pytest.param([(n, n + 1) for n in range(1500)], id="long_chain"),
        pytest.param(
            [(0, n) for n in range(500)] + [(n, -n) for n in range(500)], id="hub"
        ),
        pytest.param(
            np.random.default_rng(3).integers(0, 700, (400, 2)).tolist(), id="random"
        ),
    ],
)
def test_connected_components_match_reference_implementation(spark, edges):
    labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_components(labels_df) == expected_components(edges)


def test_components_spanning_many_blocks_are_merged(spark):
    chain_edges = [(f"link {n}", f"link {n + 1}") for n in range(1500)]
    hub_edges = [
        edge for n in range(500) for edge in [("", f"é{n}"), (f"é{n}", f"leaf {n}")]
    ]
    random_edges = (
        np.random.default_rng(3).integers(0, 700, (400, 2)).astype(str).tolist()
    )
    edges = [*chain_edges, *hub_edges, *random_edges]
    small_block_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, small_block_conf):
        labels_df = connected_components(
            make_df(spark, "a string, b string", edges), block_bytes=1
        )
    assert collect_components(labels_df) == expected_components(edges)


def test_clustering_finds_all_clusters_from_a_single_initial_cluster(spark):
    corners = [(0.0, 0.0), (0.0, 10.0), (20.0, 0.0), (20.0, 10.0)]
    rows = [(x + offset, y) for x, y in corners for offset in (-1.0, 0.0, 0.0, 1.0)]
    points_df = make_df(spark, "x double, y double", rows)
    features = [F.col("x"), F.col("y")]
    centroids = fit_centroids(points_df, features, starts=[F.lit(0)], k=4)
    assert centroids == corners
    assert_rows_equal(
        points_df.groupBy(nearest_centroid(features, centroids)).count(),
        [(n, 4) for n in range(4)],
    )


def test_clustering_returns_no_more_centroids_than_distinct_points(spark):
    points_df = make_df(spark, "x double", [(1 / 3,), (1 / 3,), (2.0,)])
    centroids = fit_centroids(points_df, [F.col("x")], starts=[F.lit(0)], k=4)
    assert centroids == [pytest.approx((1 / 3,)), (2.0,)]
