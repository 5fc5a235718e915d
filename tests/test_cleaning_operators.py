import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators import cleaning, dedupe, quality
from tallyhouse.operators.constraints import (
    Constraints,
    count_violations,
    flag_violations,
)
from tests.support import (
    assert_rows_equal,
    parse_ts,
    make_df,
    get_physical_plan,
    collect_rows,
)

EVENTS_SCHEMA = "key string, time int, value int"


def test_dedupe_keeps_earliest_event_with_nulls_last(spark):
    rows = [
        ("a", 2, 0),
        ("a", 1, None),
        ("a", 1, 9),
        ("a", 1, 9),
        ("a", None, 0),
        ("b", None, 1),
    ]
    deduped_df = dedupe.dedupe_earliest(
        make_df(spark, EVENTS_SCHEMA, rows), ["key"], "time", ["value"]
    )
    assert_rows_equal(deduped_df, [("a", 1, 9), ("b", None, 1)])


def test_null_keys_are_distinct_in_dedupe_earliest_but_not_first_per_key(spark):
    df = make_df(spark, EVENTS_SCHEMA, [(None, 1, 1), (None, 1, 1)])
    assert dedupe.dedupe_earliest(df, ["key"], "time").count() == 2
    assert dedupe.first_per_key(df, ["key"], ["time"]).count() == 1


def test_dedupe_inherits_values_only_within_the_same_key(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, 7),
        ("a", 3, 8),
        ("b", 1, None),
        (None, 1, 5),
        (None, 2, 6),
    ]
    deduped_df = dedupe.dedupe_earliest(
        make_df(spark, EVENTS_SCHEMA, rows), ["key"], "time", inherit=["value"]
    )
    assert_rows_equal(
        deduped_df, [("a", 1, 7), ("b", 1, None), (None, 1, 5), (None, 2, 6)]
    )


def test_verifying_uniqueness_adds_no_sort(spark):
    df = make_df(spark, EVENTS_SCHEMA, [("a", 1, 1), ("a", 2, 2)])
    unverified_df = dedupe.dedupe_earliest(df, ["key"], "time")
    verified_df = dedupe.dedupe_earliest(df, ["key"], "time", verify=True)
    assert get_physical_plan(verified_df).count("Sort [") == get_physical_plan(
        unverified_df
    ).count("Sort [")


def test_strict_dedupe_drops_timestamped_rows_of_ambiguous_keys(spark):
    rows = [
        *[("tied", 1, 1), ("tied", 1, 2), ("tied", 2, 3)],
        *[("untimed", None, 1), ("untimed", 1, 2)],
        *[("clear", 1, 1), ("clear", 2, 2), ("clear", 2, 3)],
        (None, 5, 5),
    ]
    deduped_df = dedupe.dedupe_earliest_strict(
        make_df(spark, EVENTS_SCHEMA, rows), ["key"], "time"
    )
    assert_rows_equal(deduped_df, [("untimed", None, 1), ("clear", 1, 1), (None, 5, 5)])


def test_row_is_kept_when_rule_evaluates_to_null(spark):
    df = make_df(spark, "value int", [(-1,), (0,), (None,)])
    assert_rows_equal(cleaning.drop_invalid_rows(df, ["value < 0"]), [(0,), (None,)])


def test_unparseable_values_become_null_unless_required(spark):
    df = make_df(
        spark, "time string, size string", [("2024-02-03", "7"), ("2024", "big")]
    )
    column_types = {"time": "timestamp_ntz", "size": "int"}
    assert_rows_equal(
        cleaning.enforce_types(df, column_types),
        [(parse_ts("2024-02-03"), 7), (None, None)],
    )
    with pytest.raises(SparkRuntimeException, match="time must not be null"):
        cleaning.enforce_types(df, column_types, required=["time"]).collect()


def test_require_unique_raises_on_duplicate_key(spark):
    df = make_df(spark, EVENTS_SCHEMA, [("a", 1, 1), ("a", 2, 2)])
    assert quality.require_unique(df, ["key", "time"]).count() == 2
    with pytest.raises(SparkRuntimeException, match="not unique"):
        quality.require_unique(df, ["key"]).count()


def test_value_counts_are_sorted_by_ascending_count(spark):
    df = make_df(
        spark, "flag string", [("Y",), ("N",), ("N",), (None,), (None,), (None,)]
    )
    assert collect_rows(quality.value_counts(df, "flag")) == [
        (None, 0),
        ("Y", 1),
        ("N", 2),
    ]


def test_nulls_are_filled_with_min_value_per_key(spark):
    unchanged_rows = [("p", "b"), ("p", "a"), ("q", None), (None, "c"), (None, None)]
    df = make_df(spark, "parcel string, address string", [*unchanged_rows, ("p", None)])
    assert_rows_equal(
        cleaning.fill_nulls_by_key(df, "parcel", "address"),
        [*unchanged_rows, ("p", "a")],
    )


@pytest.mark.parametrize(
    ("text", "trim", "from_left", "from_right"),
    [
        (
            "1 St. Ann, Town, QV",
            True,
            ("1 St. Ann", "Town, QV"),
            ("1 St. Ann", "Town", "QV"),
        ),
        ("a, b", False, ("a", " b"), (None, "a", " b")),
        ("a,b,c,", True, ("a", "b,c,"), ("b", "c", "")),
        ("alone", True, ("alone", None), (None, None, "alone")),
        (None, True, (None, None), (None, None, None)),
    ],
)
def test_splits_text_from_left_and_right(spark, text, trim, from_left, from_right):
    df = make_df(spark, "text string", [(text,)])
    assert_rows_equal(
        cleaning.split_at_first(df, "text", ("a", "b"), trim=trim), [(text, *from_left)]
    )
    split_df = cleaning.split_from_right(df, "text", ["a", "b", "c"], trim=trim)
    assert_rows_equal(split_df, [(text, *from_right)])


def test_constraint_violations_are_counted_independently(spark):
    constraints = Constraints(
        primary_key=("id",),
        foreign_key=("owner",),
        required=("size",),
        max_lengths={"owner": 2},
        ranges={"size": (0, 9)},
    )
    owners_df = make_df(spark, "owner string", [("😀😀",)])
    rows = [(1, "😀😀", 9), (1, None, 0), (2, "abc", 10), (3, "😀😀", None)]
    df = make_df(spark, "id int, owner string, size int", rows)
    assert_rows_equal(
        flag_violations(df, constraints, owners_df).select("id", "violations"),
        [(1, None), (1, None), (2, "foreign_key,length,range"), (3, "not_null")],
    )
    assert_rows_equal(
        count_violations(df, constraints, owners_df),
        [
            ("primary_key", 2),
            ("foreign_key", 1),
            ("not_null", 1),
            ("length", 1),
            ("range", 1),
        ],
    )
    with pytest.raises(ValueError, match="needs a parent"):
        flag_violations(df, constraints)
