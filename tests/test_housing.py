"""Tests for the housing reports, using synthetic records with hand-computed expected results."""

from datetime import date

import pytest

from tallyhouse.plans.housing import cleaning, market
from tests.support import assert_rows_equal, parse_ts, make_df, collect_rows

CLEAN_SALES_SCHEMA = (
    "parcel_id string, legal_reference string, property_split_city string, "
    "sale_date_converted date, sale_price bigint"
)


@pytest.fixture(scope="module")
def housing(spark):
    sale_time = parse_ts("2015-03-01 12:00")
    rows = [
        (2, "p1", "1 Elm St, Oakton", sale_time, 100, "d1", "Yes", None, "A"),
        (1, "p1", None, sale_time, 100, "d1", "Y", "9 Ash Rd, Fern, TN", "A"),
        (3, "p1", "2 Elm St, Oakton", sale_time, 100, "d2", "N", "Fern, TN", "A"),
        (4, "p2", "No comma", None, None, "d2", "N", None, None),
        (5, "p2", "No comma", None, None, "d3", None, None, None),
        (6, "p3", None, sale_time, 300, "d3", "maybe", None, None),
        (7, "p4", None, sale_time, 300, " ", "No", None, None),
        (8, None, None, None, None, " ", "No", None, None),
        (9, None, None, None, None, " ", "No", None, None),
    ]
    return make_df(spark, "housing", rows)


def test_cleaning_fills_addresses_before_deduplicating(housing):
    clean_df = cleaning.clean_sales(housing).select(
        "unique_id",
        "sale_date_converted",
        "sold_as_vacant",
        *cleaning.PROPERTY_ADDRESS_COLUMNS,
        *cleaning.OWNER_ADDRESS_COLUMNS,
    )
    sale_date = date(2015, 3, 1)
    assert_rows_equal(
        clean_df,
        [
            (1, sale_date, "Yes", "1 Elm St", "Oakton", "9 Ash Rd", "Fern", "TN"),
            (3, sale_date, "No", "2 Elm St", "Oakton", None, "Fern", "TN"),
            (4, None, "No", "No comma", None, None, None, None),
            (5, None, None, "No comma", None, None, None, None),
            (6, sale_date, "maybe", None, None, None, None, None),
            (7, sale_date, "No", None, None, None, None, None),
            (8, None, "No", None, None, None, None, None),
        ],
    )
    assert_rows_equal(cleaning.duplicate_sale_records(housing), [(2, 1, 2), (9, 8, 2)])


def test_null_address_is_filled_with_min_address_per_parcel(housing):
    assert_rows_equal(
        cleaning.filled_addresses(housing),
        [
            (1, "p1", "1 Elm St, Oakton", 2),
            (6, "p3", None, 0),
            (7, "p4", None, 0),
            (8, None, None, 0),
            (9, None, None, 0),
        ],
    )


def test_vacancy_values_are_counted_before_recoding(housing):
    assert collect_rows(cleaning.vacant_value_counts(housing)) == [
        (None, None, 0),
        ("Y", "Yes", 1),
        ("Yes", "Yes", 1),
        ("maybe", "maybe", 1),
        ("N", "No", 2),
        ("No", "No", 3),
    ]


def test_parcels_are_linked_transitively_by_non_blank_deeds(housing):
    assert_rows_equal(
        market.linked_parcel_groups(housing),
        [("p1", "p1", 3), ("p2", "p1", 3), ("p3", "p1", 3), ("p4", "p4", 1)],
    )


def test_city_price_trend_compares_only_consecutive_years(spark):
    sales = [
        ("Oak", 2015, 100),
        ("OAK", 2015, 100),
        ("Oak", 2015, 400),
        ("Oak", 2015, None),
    ]
    sales += [
        ("Oak", 2016, 100),
        ("Oak", 2016, 201),
        ("Oak", 2016, 0),
        ("Oak", 2018, 50),
    ]
    sales += [(None, 2015, 9)]
    rows = [("p", "d", city, date(year, 6, 1), price) for city, year, price in sales]
    assert_rows_equal(
        market.city_price_trend(make_df(spark, CLEAN_SALES_SCHEMA, rows)),
        [
            ("OAK", 2015, 3, 100, None),
            ("OAK", 2016, 2, 150.5, 1.505),
            ("OAK", 2018, 1, 50, None),
        ],
    )


def test_repeat_sale_trend_skips_nominal_sales_and_multi_parcel_deeds(spark):
    sales = [
        ("gifted", "d1", 2017, 100_000),
        ("gifted", "d2", 2018, 1),
        *[("gifted", "d3", 2019, 400_000)] * 2,
        ("gifted", "d4", 2019, 300_000),
        ("bundled", "d5", 2017, 100_000),
        ("bundled", "d6", 2019, 900_000),
        ("other", "d6", 2019, 900_000),
        ("other", "d7", 2021, None),
    ]
    rows = [
        (parcel, deed, None, date(year, 1, 1), price)
        for parcel, deed, year, price in sales
    ]
    assert_rows_equal(
        market.repeat_sale_trend(make_df(spark, CLEAN_SALES_SCHEMA, rows)),
        [(2018, 0, None, 1), (2019, 1, 100, 0)],
    )
