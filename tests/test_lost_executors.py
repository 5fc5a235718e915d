"""Tests that results are recomputed unchanged after executors lose their shuffle and cached data."""

import pytest

from tallyhouse.operators.salting import salted_join
from tallyhouse.plans.delivery.queries import order_item_labels
from tallyhouse.plans.housing.queries import linked_parcel_groups
from tallyhouse.plans.loyalty.queries import member_purchase_ranking
from tallyhouse.plans.outbreak.queries import cumulative_coverage
from tallyhouse.plans.telemetry.queries import user_segments
from tallyhouse.session import settings
from tests.support import assert_results_equal, simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        order_item_labels,
        linked_parcel_groups,
        member_purchase_ranking,
        user_segments,
        cumulative_coverage,
    ],
)
def test_query_result_is_unchanged_after_executor_loss(spark, sample_dir, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = query(spark, sample_dir)
        expected = result_df.toArrow()
        simulate_executor_loss(spark)
        assert_results_equal(result_df, expected)


def test_salted_join_is_unchanged_after_executor_loss(spark):
    left_df = (
        spark.range(600)
        .selectExpr("least(id, 400) AS key", "id % 7 AS value")
        .repartition(5)
    )
    right_df = left_df.toDF("key", "other")
    joined_df = salted_join(left_df, right_df, ["key"])
    joined_df.toArrow()
    simulate_executor_loss(spark)
    assert_results_equal(joined_df, left_df.join(right_df, "key"))
