"""Tests for physical plan properties that query results on small inputs cannot reveal."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.salting import salted_lookup, salted_join
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.delivery import queries as delivery
from tallyhouse.plans.housing import queries as housing
from tallyhouse.plans.housing.cleaning import SALE_KEY
from tallyhouse.plans.loyalty import queries as loyalty
from tallyhouse.plans.outbreak import queries as outbreak
from tallyhouse.plans.outbreak.coverage import LOCATION_DATE_KEY
from tallyhouse.plans.telemetry import queries as telemetry
from tallyhouse.session import SHUFFLE_PARTITIONS_KEY, settings
from tallyhouse.sources import scratch
from tallyhouse.sources.raw import RawTables
from tests.support import assert_results_equal, get_physical_plan, write_tables

# Lower the size thresholds so Spark plans megabytes like terabytes, with the default skew factor.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}
NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}
# Physical plan markers for an AQE skew join split and for this library's key salting.
SPLIT, SALTED = "skew=true", "_salt"


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (telemetry.cohort_retention, "IsNotNull(usr_id)", "event_client_time_local"),
        (loyalty.promo_points, "EqualTo(account_kind,member)", "extras"),
        (delivery.delivery_profit, "IsNotNull(order_id)", "pickup_time"),
        (outbreak.top_death_rates, "IsNotNull(continent)", "total_cases"),
        (housing.city_price_trend, "GreaterThan(sale_price,0)", "tax_district"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_dir, query, pushed, unread):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(query(spark, small_dir))
    assert pushed in plan
    assert unread not in plan


def test_aqe_splits_skewed_lookup_but_not_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 200_000, numPartitions=16).select("id", key)
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))

    def uses_skew_join(joined_df):
        spans_df = joined_df.groupBy("key").agg(
            F.max(F.col("id") - F.col("first")).alias("span")
        )
        max_span_df = spans_df.agg(F.max("span"))
        assert max_span_df.collect() == [(199_998,)]
        return SPLIT in get_physical_plan(max_span_df)

    with settings(spark, LARGE_INPUT_CONF):
        assert uses_skew_join(lookup(skewed_df, min_ids_df, ["key"]))
        assert not uses_skew_join(skewed_df.join(min_ids_df, "key"))


def test_broadcasts_only_tables_below_size_threshold(spark):
    df = spark.range(10_000)
    lookup_df = spark.range(5_000)
    with settings(spark, LARGE_INPUT_CONF):
        assert "Broadcast" in get_physical_plan(
            df.join(broadcast_if_small(lookup_df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(broadcast_if_small(lookup_df, 1_000), "id")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [2, 3, None])
def test_salted_lookup_distributes_duplicates_and_matches_plain_join(
    spark, how, hot_key
):
    key = (
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(F.lit(hot_key)).alias("key")
    )
    skewed_df = spark.range(0, 90_000, numPartitions=16).select(key)
    lookup_df = spark.range(0, 90_000, 2).select(
        F.col("id").cast("int").alias("key"), "id"
    )
    with settings(spark, NO_AQE_CONF):
        salted_df = salted_lookup(skewed_df, lookup_df, ["key"], how)
        assert_results_equal(salted_df, skewed_df.join(lookup_df, "key", how))
        assert max_partition_rows(salted_df) < 12_000


def test_salted_join_distributes_hot_keys_on_either_or_both_sides(spark):
    def make_skewed_df(hot_key, id_alias):
        row_id = F.col("id")
        key = (
            F.when(row_id % 3 == 0, hot_key)
            .when(row_id % 100 == 1, -1)
            .otherwise(row_id)
        )
        return spark.range(0, 30_000, numPartitions=16).select(
            key.alias("key"), row_id.alias(id_alias)
        )

    left = make_skewed_df(2, "a")
    right = make_skewed_df(4, "b")
    keys_df = spark.range(-1, 30_000).toDF("key")
    with settings(spark, {**NO_AQE_CONF, "spark.sql.shuffle.partitions": "250"}):
        joined_df = salted_join(left, right, ["key"], keys_df)
        assert_results_equal(joined_df, left.join(right, "key"))
        assert max_partition_rows(joined_df) < 4_000


def test_salted_join_distributes_key_skewed_only_in_join_output(spark):
    key = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 300_000, numPartitions=16).select(key)
    with settings(spark, NO_AQE_CONF):
        joined_df = salted_join(df, df, ["key"])
        assert joined_df.count() == 3_000**2 + 297_000
        assert max_partition_rows(joined_df) < 3_000**2 / 8


@pytest.mark.parametrize("conditions", [NO_AQE_CONF, {SHUFFLE_PARTITIONS_KEY: "32"}])
def test_duplicates_in_single_file_tables_are_distributed(spark, tmp_path, conditions):
    days = [date(2022, 1, 1)] * 2_000 + [
        date(2022, 1, 2) + timedelta(n) for n in range(500)
    ]
    data_dir = write_tables(
        tmp_path,
        deaths=[("North", "Here", day, 100) for day in days],
        vaccinations=[("Here", day, 1) for day in days],
    )
    with settings(spark, conditions):
        coverage_df = outbreak.cumulative_coverage(spark, data_dir)
        assert coverage_df.count() == 2_000**2 + 500
        assert max_partition_rows(coverage_df) < 2_000**2 / 8


@pytest.mark.parametrize(
    "query",
    [
        telemetry.activity_heatmap,
        loyalty.member_purchase_ranking,
        outbreak.cumulative_coverage,
    ],
)
def test_large_joins_do_not_require_shared_storage(
    spark, sample_dir, monkeypatch, query
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    monkeypatch.setattr(scratch, "shared_folder", None)
    with settings(spark, NO_AQE_CONF):
        assert query(spark, sample_dir).count() > 0


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (telemetry.clean_launches, 1),
        (telemetry.funnel_conversion, 4),
        (telemetry.user_features, 5),
        (telemetry.staging_reconciliation, 9),
        (delivery.delivery_report, 4),
        (delivery.delivered_by_product, 2),
        (delivery.customisation_counts, 2),
    ],
)
def test_queries_avoid_redundant_file_scans(spark, small_dir, query, scans):
    with settings(spark, {**NO_AQE_CONF, SHUFFLE_PARTITIONS_KEY: "2"}):
        assert get_physical_plan(query(spark, small_dir)).count("FileScan") == scans


@pytest.mark.parametrize(
    ("query", "table", "key", "sign"),
    [
        (telemetry.activity_heatmap, "launch_resume", ["usr_id"], SALTED),
        (telemetry.ordered_funnel, "launch_resume", ["usr_id"], SALTED),
        (telemetry.staging_reconciliation, "launch_resume", ["usr_id"], SALTED),
        (delivery.delivery_report, "customer_orders", ["order_id"], SPLIT),
        (delivery.delivery_report, "runner_orders", ["order_id"], SPLIT),
        (
            loyalty.member_purchase_ranking,
            "customer_orders",
            ["customer_id", "order_time"],
            SALTED,
        ),
        (outbreak.cumulative_coverage, "deaths", LOCATION_DATE_KEY, SALTED),
        (outbreak.cumulative_coverage, "vaccinations", LOCATION_DATE_KEY, SALTED),
        (housing.duplicate_sale_records, "housing", SALE_KEY, SALTED),
    ],
)
def test_hot_key_with_one_third_of_rows_is_split_or_salted(
    spark, large_dir, monkeypatch, query, table, key, sign
):
    original_read = RawTables.read
    df = original_read(RawTables(spark, large_dir), table)
    first_key = (
        df.dropna().select(*[F.col(name).cast("string") for name in key]).first()
    )
    use_hot_key = F.xxhash64(*df.columns) % 3 == 0
    hot_key = {
        name: F.lit(first_key[name]).cast(df.schema[name].dataType) for name in key
    }
    skewed_df = df.repartition(8).withColumns(
        {
            name: F.when(use_hot_key, value).otherwise(F.col(name))
            for name, value in hot_key.items()
        }
    )
    monkeypatch.setattr(
        RawTables,
        "read",
        lambda self, name: skewed_df if name == table else original_read(self, name),
    )

    expected = query(spark, large_dir).toArrow()
    with settings(spark, LARGE_INPUT_CONF):
        result = query(spark, large_dir)
        assert_results_equal(result, expected)
        assert sign in get_physical_plan(result)
