"""Tests for the loyalty reports, using a small dataset with hand-calculated results."""

from datetime import date

import pytest

from tallyhouse.plans.loyalty import customers, membership
from tallyhouse.plans.loyalty.scheme import PointsScheme, join_menu_prices
from tests.support import assert_rows_equal, make_df, collect_rows

# Sample rows for the menu, members and purchases tables.
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", date(2021, 1, 7)), ("B", date(2021, 1, 9))]
PURCHASES = [
    ("A", date(2021, 1, 1), 1),
    ("A", date(2021, 1, 1), 2),
    ("A", date(2021, 1, 7), 2),
    ("A", date(2021, 1, 10), 3),
    ("A", date(2021, 1, 11), 3),
    ("A", date(2021, 1, 11), 3),
    ("B", date(2021, 1, 1), 2),
    ("B", date(2021, 1, 2), 2),
    ("B", date(2021, 1, 4), 1),
    ("B", date(2021, 1, 11), 1),
    ("B", date(2021, 1, 16), 3),
    ("B", date(2021, 2, 1), 3),
    ("C", date(2021, 1, 1), 3),
    ("C", date(2021, 1, 1), 3),
    ("C", date(2021, 1, 7), 3),
]
SALES_SCHEMA = "customer_id string, order_date date, product_id int"


@pytest.fixture(scope="module")
def shop(spark):
    return (
        make_df(spark, SALES_SCHEMA, PURCHASES),
        make_df(spark, "product_id int, product_name string, price int", MENU),
        make_df(spark, "customer_id string, join_date date", MEMBERS),
    )


@pytest.fixture(scope="module")
def sales(shop):
    return join_menu_prices(*shop[:2], keep_unknown=True)


def test_customer_spend_visits_and_points(sales):
    totals = [("A", 76, 4, 860), ("B", 74, 6, 940), ("C", 36, 2, 360)]
    assert_rows_equal(customers.customer_totals(sales), totals)
    assert_rows_equal(
        customers.customer_spend(sales), [("A", 76), ("B", 74), ("C", 36)]
    )
    assert_rows_equal(customers.visit_days(sales), [("A", 4), ("B", 6), ("C", 2)])
    assert_rows_equal(
        customers.loyalty_points(sales), [("A", 860), ("B", 940), ("C", 360)]
    )


def test_loyalty_points_with_custom_scheme(sales):
    scheme = PointsScheme(rate=1, bonus_rate=3, bonus_product=3)
    assert_rows_equal(
        customers.loyalty_points(sales, scheme), [("A", 148), ("B", 122), ("C", 108)]
    )


def test_first_purchases_include_later_customers_only_in_per_customer_mode(spark, shop):
    sales, menu, _ = shop
    sales = join_menu_prices(
        sales.union(make_df(spark, SALES_SCHEMA, [("D", date(2021, 1, 2), 1)])), menu
    )
    first_day_rows = [("A", "sushi"), ("A", "curry"), ("B", "curry"), ("C", "ramen")]
    assert_rows_equal(
        customers.first_purchases(sales), [*first_day_rows, ("D", "sushi")]
    )
    assert_rows_equal(
        customers.first_purchases(sales, per_customer=False), first_day_rows
    )


def test_top_and_favourite_products(sales):
    assert collect_rows(customers.top_product(sales, n=2)) == [
        ("ramen", 8),
        ("curry", 4),
    ]
    tied_rows = [("B", name, 2) for _, name, _ in MENU]
    assert_rows_equal(
        customers.favourite_products(sales),
        [("A", "ramen", 3), *tied_rows, ("C", "ramen", 3)],
    )


def test_purchase_on_join_date_counts_as_member_purchase(shop):
    member_sales_counts = (
        membership.enrich_sales(*shop)
        .filter("member = 'Y'")
        .groupBy("customer_id")
        .count()
    )
    assert_rows_equal(member_sales_counts, [("A", 4), ("B", 3)])
    assert_rows_equal(
        membership.first_purchase_after_joining(*shop), [("A", "curry"), ("B", "sushi")]
    )
    assert_rows_equal(
        membership.pre_membership_totals(*shop), [("A", 2, 25), ("B", 3, 40)]
    )


@pytest.mark.parametrize(("latest", "product"), [(True, "sushi"), (False, "curry")])
def test_purchases_before_joining(shop, latest, product):
    purchases_df = membership.purchase_before_joining(*shop, latest=latest)
    assert_rows_equal(purchases_df, [("A", "sushi"), ("A", "curry"), ("B", product)])


def test_promo_points_accrue_through_month_end(shop):
    assert_rows_equal(membership.promo_points(*shop), [("A", 1370), ("B", 820)])
    assert_rows_equal(
        membership.promo_points(*shop, month=date(2021, 2, 1)),
        [("A", 1370), ("B", 940)],
    )


def test_only_member_purchases_are_ranked(shop):
    ranked_df = membership.member_purchase_ranking(*shop).orderBy(
        "customer_id", "order_date"
    )
    assert [row[-1] for row in collect_rows(ranked_df)] == [
        *[None, None, 1, 2, 3, 3],
        *[None, None, None, 1, 2, 3],
        *[None, None, None],
    ]


def test_spend_before_and_after_joining(shop):
    january = date(2021, 1, 1)
    assert_rows_equal(
        membership.membership_spend_change(*shop), [(january, 2, 65, 85, 4, 6)]
    )
    assert_rows_equal(
        membership.membership_spend_change(*shop, days=5), [(january, 2, 10, 61, 1, 4)]
    )
