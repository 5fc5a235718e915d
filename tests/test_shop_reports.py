"""Tests for the shop reports, mostly using small synthetic inputs with hand-calculated results."""

from datetime import date, timedelta
from math import dist
from statistics import mean

import pytest

from tallyhouse.plans.delivery import baskets, forecast, orders, queries, runners, sql
from tallyhouse.plans.delivery.catalog import extend_catalog
from tallyhouse.plans.delivery.cleaning import clean_runs
from tallyhouse.plans.loyalty.customers import repeat_purchase_cohorts
from tallyhouse.sources.store import Store
from tests.support import assert_rows_equal, parse_ts, make_df, run_sql


def test_cohorts_count_distinct_customers_per_month(spark):
    january = date(2021, 1, 1)
    march = date(2021, 3, 1)
    sales = [(1, date(2021, 1, 31)), (1, march), (1, march), (2, january), (3, march)]
    sales += [(None, january), (4, None)]
    assert_rows_equal(
        repeat_purchase_cohorts(
            make_df(spark, "customer_id bigint, order_date date", sales)
        ),
        [(january, 0, 2, 100), (january, 2, 1, 50), (march, 0, 1, 100)],
    )


def test_order_volume_counts_duplicate_lines_but_not_null_order_ids(spark):
    friday = parse_ts("2021-01-01 23:59")
    saturday = parse_ts("2021-01-02 23:00")
    rows = [
        (1, friday),
        (1, friday),
        (2, saturday),
        (None, parse_ts("2021-01-03 00:00")),
        (3, None),
    ]
    lines = make_df(spark, "order_id bigint, order_time timestamp_ntz", rows)
    assert_rows_equal(
        orders.order_volume_by_time(lines),
        [
            ("hour", "23", 3),
            ("hour", "0", 0),
            ("hour", None, 1),
            ("weekday", "Friday", 2),
            ("weekday", "Saturday", 1),
            ("weekday", "Sunday", 0),
            ("weekday", None, 1),
        ],
    )


def test_runner_ratings_exclude_invalid_ratings_and_cancelled_runs(spark):
    runs = [
        (1, 2, None),
        (1, 2, "null"),
        (1, 5, ""),
        (1, 3, None),
        (1, 9, None),
        (1, 1, "Late"),
    ]
    runs += [(2, None, None), (None, 5, None)]
    rows = [dict(zip(["runner_id", "rating", "cancellation"], run)) for run in runs]
    assert_rows_equal(
        runners.runner_ratings(clean_runs(make_df(spark, "runner_orders", rows))),
        [(1, 5, 4, 3, 50), (2, 1, 0, None, None)],
    )


def test_extend_catalog_rerun_writes_no_new_batch(spark, tmp_path):
    menu = make_df(spark, "menu", [(1, "Plain", 8, "1")])
    toppings = make_df(spark, "pizza_toppings", [(1, "Cheese")])
    for _ in range(2):
        extend_catalog(Store(spark, str(tmp_path)), menu, toppings)
    assert len(list(tmp_path.glob("catalog/batch=*"))) == 2


def test_basket_rules_ignore_duplicate_and_unknown_products(spark):
    basket_items = [[1, 2, 10, 10], [1, 2, 10, 99], [1, 2], [1], [99, None]]
    rows = [
        (order, product)
        for order, basket in enumerate(basket_items)
        for product in basket
    ]
    lines = make_df(spark, "order_id bigint, product_id bigint", [*rows, (None, 1)])
    menu = make_df(spark, "product_id bigint", [(1,), (2,), (10,)])
    rules = baskets.basket_rules(lines, menu, min_baskets=2)
    assert rules.count() == 9
    assert_rows_equal(
        rules.filter("antecedent_ids LIKE '%,%'"),
        [
            ("1,2", 10, 2, 0.5, 2 / 3, 4 / 3),
            ("1,10", 2, 2, 0.5, 1, 4 / 3),
            ("2,10", 1, 2, 0.5, 1, 1),
        ],
    )


def test_backtest_does_not_train_on_holdout_days(spark):
    schema = "topping_name string, demand_date date, portions bigint"
    rows = [
        ("Ham", date(2021, 1, 1) + timedelta(n), 10 if n < 70 else 500)
        for n in range(84)
    ]
    toppings = make_df(
        spark, "pizza_toppings", [(1, "Ham"), (2, "Ham"), (3, "Unloved")]
    )
    forecast_rows = forecast.forecast_demand(
        make_df(spark, schema, rows), toppings
    ).collect()
    ham_rows = [row for row in forecast_rows if row.topping_name == "Ham"]
    assert [row.predicted_portions for row in ham_rows if row.holdout] == pytest.approx(
        [10] * 14
    )
    assert [row.predicted_portions > 300 for row in ham_rows if not row.holdout] == [
        True
    ] * 14
    assert [row.predicted_portions for row in forecast_rows if row not in ham_rows] == [
        0
    ] * 28
    assert forecast.forecast_demand(make_df(spark, schema, []), toppings).isEmpty()


@pytest.mark.parametrize("size", ["sample_dir", "large_dir"])
def test_forecast_beats_weekday_mean_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    statement = f"""{sql.WITH_ITEMS}, portions AS (
        SELECT order_time, removed, topping_id, 1 + list_contains(added, topping_id)::INT AS n
        FROM items JOIN bridge USING (product_id)
        UNION ALL SELECT order_time, removed, topping_id, 1
        FROM (SELECT *, unnest(list_distinct(added)) AS topping_id FROM items)
        JOIN menu USING (product_id) ANTI JOIN bridge USING (product_id, topping_id))
        SELECT topping_name, order_time::DATE, sum(n)::BIGINT
        FROM portions JOIN pizza_toppings USING (topping_id)
        WHERE NOT list_contains(removed, topping_id) GROUP BY ALL"""
    names, dates, portions = run_sql(data_dir, statement).to_pydict().values()
    demand = dict(zip(zip(names, dates), portions))
    forecast_rows = queries.topping_demand_forecast(spark, data_dir).collect()
    holdout_rows = [row for row in forecast_rows if row.holdout]
    holdout_start = min(row.demand_date for row in holdout_rows)

    def weekday_mean(row):
        same_weekday = holdout_start + timedelta(
            (row.demand_date - holdout_start).days % 7
        )
        prior_dates = [same_weekday - timedelta(weeks=lag) for lag in (1, 2, 3, 4)]
        return mean(demand.get((row.topping_name, day), 0) for day in prior_dates)

    actual = [demand.get(row[:2], 0) for row in holdout_rows]
    assert [row.actual_portions for row in holdout_rows] == actual
    error = dist(actual, [row.predicted_portions for row in holdout_rows])
    assert error < dist(actual, list(map(weekday_mean, holdout_rows)))
    assert (
        0.8
        < sum(row.predicted_portions for row in forecast_rows if not row.holdout)
        / sum(actual)
        < 1.25
    )
