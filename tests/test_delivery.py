"""Tests for the delivery reports, using a small dataset with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tallyhouse.plans.delivery import (
    catalog,
    jobs,
    orders,
    recipes,
    revenue,
    runners,
    waits,
)
from tallyhouse.plans.delivery.cleaning import (
    DeliveryInputs,
    clean_runs,
    build_rating_tables,
)
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store
from tests.support import (
    assert_rows_equal,
    parse_ts,
    make_df,
    collect_rows,
    write_tables,
)

# Sample data: toppings, menu, order lines, delivery runs and runner signups.
TOPPINGS = [
    (1, "Bacon"),
    (2, "BBQ Sauce"),
    (3, "Beef"),
    (4, "Cheese"),
    (5, "Chicken"),
    (6, "Mushrooms"),
    (7, "Onions"),
    (8, "Pepperoni"),
    (9, "Peppers"),
    (10, "Salami"),
    (11, "Tomatoes"),
    (12, "Tomato Sauce"),
]
MENU = [
    (1, "Meatlovers", 12, "1,2,3,4,5,6,8,10"),
    (2, "Vegetarian", 10, "4,6,7,9,11,12"),
]
ORDER_LINES = [
    (1, 101, 1, "", "", "2020-01-01 18:05:02"),
    (2, 101, 1, "", "", "2020-01-01 19:00:52"),
    (3, 102, 1, "", "", "2020-01-02 23:51:23"),
    (3, 102, 2, "", None, "2020-01-02 23:51:23"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 2, "4", "", "2020-01-04 13:23:46"),
    (5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
    (6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
    (7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
    (8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
    (9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
    (10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
    (10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
]
RUNS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", "", 3),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", "", 4),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None, 5),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None, 2),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None, 1),
    (6, 3, "null", "null", "null", "cancelled", 3),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null", 4),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null", 1),
    (9, 2, "null", "null", "null", "cancelled", 3),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null", 5),
]
SIGNUPS = [
    (1, "runner", date(2021, 1, 1)),
    (2, "runner", date(2021, 1, 3)),
    (3, "runner", date(2021, 1, 8)),
    (4, "runner", date(2021, 1, 15)),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        pizza_toppings=TOPPINGS,
        menu=MENU,
        customer_orders=[
            (*line, parse_ts(order_time)) for *line, order_time in ORDER_LINES
        ],
        runner_orders=RUNS,
        signups=SIGNUPS,
    )
    return DeliveryInputs(RawTables(spark, data_dir))


@pytest.fixture(scope="module")
def bridge(shop):
    return recipes.explode_recipes(shop.menu, shop.toppings)


def column(df, sort_col, value_col):
    return [
        value
        for _, value in collect_rows(df.orderBy(sort_col).select(sort_col, value_col))
    ]


def test_headline_figures(shop):
    metrics_df = jobs.headline_figures(shop.lines, shop.runs, shop.menu)
    assert_rows_equal(metrics_df, [(14, 10, 1, 40, 10, 30, 138)])


def test_delivered_items(shop):
    assert_rows_equal(
        orders.delivered_by_product(shop.lines, shop.runs), [(1, 9), (2, 3)]
    )
    assert_rows_equal(orders.largest_delivered_order(shop.lines, shop.runs), [(4, 3)])
    changed = [(103, "CHANGE", 3), (104, "CHANGE", 2), (105, "CHANGE", 1)]
    unchanged = [(101, "NOT CHANGE", 2), (102, "NOT CHANGE", 3), (104, "NOT CHANGE", 1)]
    assert_rows_equal(
        orders.customisation_counts(shop.lines, shop.runs), changed + unchanged
    )
    assert_rows_equal(orders.order_dispatch_audit(shop.lines, shop.runs), [])


def test_ordered_items(shop):
    product_mix_df = orders.customer_product_mix(shop.lines, shop.menu).filter(
        "product_name = 'Meatlovers'"
    )
    assert column(product_mix_df, "customer_id", "amount_pizza") == [2, 2, 3, 3]
    hourly_counts = [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert_rows_equal(orders.volume_by_hour(shop.lines), hourly_counts)
    weekday_counts = [("Wednesday", 5), ("Thursday", 3), ("Friday", 1), ("Saturday", 5)]
    assert_rows_equal(orders.volume_by_weekday(shop.lines), weekday_counts)


def test_runner_performance(shop):
    assert_rows_equal(
        runners.deliveries_per_courier(shop.runs), [(1, 4), (2, 3), (3, 1)]
    )
    assert_rows_equal(
        runners.courier_success_rate(shop.runs), [(1, 4, 100), (2, 3, 75), (3, 1, 50)]
    )
    speeds = column(runners.delivery_speed(shop.runs), "order_id", "avg_speed")
    assert speeds == [37.5, 44.44, 40.2, 35.1, 40, 60, 93.6, 60]


def test_signups_by_calendar_week_or_anchor_date(shop):
    assert_rows_equal(
        runners.signups_by_week(shop.runner_signups), [(1, 2), (2, 1), (3, 1)]
    )
    anchored_df = runners.signups_by_week(shop.runner_signups, anchor=date(2021, 1, 2))
    assert_rows_equal(anchored_df, [(0, 1), (1, 2), (2, 1)])


@pytest.mark.parametrize(("per_order", "second"), [(False, 50.2 / 3), (True, 18.4)])
def test_avg_distance_per_customer(shop, per_order, second):
    avg_distance_df = runners.avg_distance_per_customer(
        shop.lines, shop.runs, per_order
    )
    expected = pytest.approx([20, second, 23.4, 10, 25])
    assert column(avg_distance_df, "customer_id", "average_distance") == expected


def test_wait_times_count_minute_boundaries_crossed(shop):
    by_runner_df = waits.avg_pickup_minutes(shop.lines, shop.runs)
    assert column(by_runner_df, "runner_id", "average_time") == pytest.approx(
        [14.25, 61 / 3, 10]
    )
    by_size_df = waits.prep_time_by_order_size(shop.lines, shop.runs)
    assert_rows_equal(by_size_df, [(1, 12.2, 12.2), (2, 18.5, 9.25), (3, 30, 10)])


def test_delivery_report_counts_elapsed_minutes(spark, shop):
    report_df = runners.delivery_report(shop.lines, shop.runs)
    assert column(report_df, "order_id", "time_order_pickup") == [
        10,
        10,
        21,
        29,
        10,
        10,
        20,
        15,
    ]
    early_order_df = make_df(
        spark,
        "customer_orders",
        [{"order_id": 1, "order_time": parse_ts("2020-01-01 17:00")}],
    )
    for wrap_hour, expected_minutes in [(False, 75), (True, 15)]:
        report_df = runners.delivery_report(early_order_df, shop.runs, wrap_hour)
        assert column(report_df, "order_id", "time_order_pickup") == [expected_minutes]


def test_order_with_many_lines_and_runs_avoids_join_explosion(spark):
    order_times = [
        parse_ts("2020-01-01") + timedelta(minutes=n) for n in range(100_000)
    ]
    lines_df = make_df(
        spark,
        "customer_orders",
        [{"order_id": 1, "order_time": t} for t in order_times],
    )
    pickups = [
        {"order_id": 1, "pickup_time": str(t + timedelta(minutes=7))}
        for t in order_times
    ]
    runs_df = clean_runs(make_df(spark, "runner_orders", pickups))
    assert_rows_equal(orders.largest_delivered_order(lines_df, runs_df), [(1, 10**10)])
    assert_rows_equal(waits.avg_pickup_minutes(lines_df, runs_df), [(None, 7)])
    assert_rows_equal(
        waits.prep_time_regression(lines_df, runs_df), [(10**10, None, None, None)]
    )


def test_constant_wait_times_give_zero_slope_and_null_correlation(spark):
    lines = [
        {"order_id": order_id, "order_time": parse_ts("2020-01-01 10:00:50")}
        for order_id in (1, 2, 2)
    ]
    runs = [
        {"order_id": order_id, "pickup_time": "2020-01-01 10:02:10"}
        for order_id in (1, 2)
    ]
    regression_df = waits.prep_time_regression(
        make_df(spark, "customer_orders", lines),
        clean_runs(make_df(spark, "runner_orders", runs)),
    )
    assert_rows_equal(regression_df, [(2, 2.0, 0.0, None)])


def test_revenue(shop):
    assert_rows_equal(
        revenue.revenue_with_extras(shop.lines, shop.runs, shop.menu), [(142,)]
    )
    profit = collect_rows(revenue.delivery_profit(shop.lines, shop.runs, shop.menu))
    assert profit == [pytest.approx((138, 43.56, 94.44))]


@pytest.mark.parametrize(("by_length", "earned"), [(False, 13), (True, 14)])
def test_revenue_with_two_digit_extra_id(spark, shop, by_length, earned):
    lines_df = make_df(
        spark, "customer_orders", [{"order_id": 1, "product_id": 1, "extras": "10"}]
    )
    revenue_df = revenue.revenue_with_extras(
        lines_df, shop.runs, shop.menu, by_length=by_length
    )
    assert_rows_equal(revenue_df, [(earned,)])


def test_recipes_and_options(shop, bridge):
    assert bridge.count() == 14
    vegetarian_toppings = column(
        recipes.standard_ingredients(bridge), "product_id", "standard_toppings"
    )[1]
    assert (
        vegetarian_toppings == "Cheese,Mushrooms,Onions,Peppers,Tomatoes,Tomato Sauce"
    )
    assert collect_rows(
        recipes.option_frequency(shop.lines, shop.toppings).drop("topping_id")
    ) == [
        *[
            ("exclusion", "Cheese", 4),
            ("exclusion", "BBQ Sauce", 1),
            ("exclusion", "Mushrooms", 1),
        ],
        *[("extra", "Bacon", 4), ("extra", "Cheese", 1), ("extra", "Chicken", 1)],
    ]
    options_df = recipes.explode_line_options(shop.numbered_lines).filter(
        "order_id = 4"
    )
    assert column(options_df, "record_id", "record_id") == [5, 6, 7]


def test_item_labels_and_ingredient_lists(shop, bridge):
    lines_df = shop.numbered_lines.filter("order_id = 9")
    label = "Meatlovers - Exclude Cheese - Extra Bacon, Chicken"
    assert_rows_equal(
        recipes.order_item_labels(lines_df, shop.menu, shop.toppings), [(12, 9, label)]
    )
    ingredients = (
        "Meatlovers:2xBacon,2xChicken,BBQ Sauce,Beef,Mushrooms,Pepperoni,Salami"
    )
    assert_rows_equal(
        recipes.ingredient_lists(lines_df, shop.menu, bridge), [(12, 9, ingredients)]
    )


def test_ingredient_usage_is_sorted_by_descending_count(shop, bridge):
    usage = collect_rows(recipes.ingredient_usage(shop.lines, shop.runs, bridge))
    assert usage[:3] == [("Bacon", 11), ("Mushrooms", 11), ("Cheese", 10)]
    assert [portions for _, portions in usage[3:]] == [9, 9, 9, 9, 8, 3, 3, 3, 3]
    off_recipe_df = recipes.off_recipe_usage(
        shop.lines, shop.runs, shop.menu, shop.toppings
    )
    assert_rows_equal(off_recipe_df, [("Bacon", 1)])


def test_invalid_ratings_are_quarantined(spark):
    rows = [(1, 5), (1, 5), (1, 1), (2, None), (3, 0), (None, 3)]
    tables = build_rating_tables(make_df(spark, "order_id bigint, rating int", rows))
    assert_rows_equal(tables["ratings"], [(1, 5), (1, 1)])
    assert_rows_equal(
        tables["rejected_ratings"], [(3, 0, "range"), (None, 3, "not_null")]
    )


def test_extend_catalog_is_idempotent(spark, shop, tmp_path):
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        catalog_df = catalog.extend_catalog(store, shop.menu, shop.toppings)
        assert_rows_equal(
            catalog_df, [*MENU, (3, "Supreme", 10, ",".join(map(str, range(1, 13))))]
        )
