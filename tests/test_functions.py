from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import numbers, text, times
from tallyhouse.session import settings
from tests.messy import INVALID_TIMESTAMPS
from tests.support import parse_ts, make_df, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_sql_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_function_outputs(spark, data_type, function, cases):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    # Repartition so the optimizer cannot fold the expression and the generated code is exercised.
    result_df = input_df.repartition(2).select(
        "value", function(F.col("value")).alias("result")
    )
    assert dict(collect_rows(result_df)) == cases


def test_timestamps_are_parsed_strictly(spark):
    cases = {
        "2024-02-29": parse_ts("2024-02-29 00:00"),
        " 2024-02-03T13:06:56 ": parse_ts("2024-02-03 13:06:56"),
        "2024-03-10 02:30:00.5": parse_ts("2024-03-10 02:30:00.500"),
        "9999-12-31 23:59:59.9999999": parse_ts("9999-12-31 23:59:59.999999"),
        "0001-01-01": parse_ts("0001-01-01 00:00"),
    }
    assert_function_outputs(
        spark,
        "string",
        times.parse_time,
        cases | dict.fromkeys([*INVALID_TIMESTAMPS, None]),
    )


def test_parse_time_accepts_additional_formats(spark):
    cases = {
        "10/03/2024 02:30": parse_ts("2024-03-10 02:30"),
        "2024-01-02": parse_ts("2024-01-02 00:00"),
        "31/02/2024 10:00": None,
    }
    assert_function_outputs(
        spark, "string", lambda col: times.parse_time(col, ["dd/MM/yyyy HH:mm"]), cases
    )


def test_periods_round_down_before_and_after_unix_epoch(spark):
    def truncate_to_hour(col):
        return times.period_start(times.period_index(col, 3600), 3600)

    cases = {
        parse_ts("1969-12-31 23:59:59.500"): parse_ts("1969-12-31 23:00"),
        parse_ts("2024-03-10 02:59:59"): parse_ts("2024-03-10 02:00"),
        None: None,
    }
    assert_function_outputs(spark, "timestamp_ntz", truncate_to_hour, cases)


def test_calendar_week_one_contains_january_first(spark):
    cases = {
        date(2022, 1, 1): 1,
        date(2022, 1, 2): 1,
        date(2022, 1, 3): 2,
        date(2019, 12, 31): 53,
        date(2012, 12, 31): 54,
        None: None,
    }
    assert_function_outputs(spark, "date", times.calendar_week, cases)


def test_weekday_name_is_null_for_null_timestamp(spark):
    cases = {
        parse_ts("2024-03-10 02:30"): "Sunday",
        parse_ts("2024-03-09 23:59"): "Saturday",
        None: None,
    }
    assert_function_outputs(spark, "timestamp_ntz", times.weekday_name, cases)


def test_null_if_missing_ignores_case_but_not_leading_spaces(spark):
    cases = {
        "": None,
        "  ": None,
        "NuLL ": None,
        None: None,
        " null": " null",
        "1, 2 ": "1, 2 ",
    }
    assert_function_outputs(spark, "string", text.null_if_missing, cases)


def test_id_list_skips_invalid_tokens(spark):
    cases = {
        "07, 3 ,,3": [7, 3, 3],
        "1 2,x,-1,1.0,٣,4": [4],
        f"{'9' * 18},{'9' * 19}": [10**18 - 1],
        None: [],
    }
    assert_function_outputs(spark, "string", text.id_list, cases)


def test_long_id_list_is_not_truncated(spark):
    ids = list(range(50_000))
    assert_function_outputs(
        spark, "string", text.id_list, {", ".join(map(str, ids)): ids}
    )


def test_quantity_parsers_accept_only_specified_units(spark):
    distance_cases = {
        " 7.5 KM ": 7.5,
        "3": 3.0,
        "3.": None,
        "4,7 km": None,
        "2 mi": None,
        "-1": None,
    }
    assert_function_outputs(
        spark,
        "string",
        lambda col: text.parse_decimal_quantity(col, ["km"]),
        distance_cases,
    )
    duration_cases = {"19Mins": 19, "17.5": None, "9" * 10: None, "mins": None}
    assert_function_outputs(
        spark,
        "string",
        lambda col: text.parse_integer_quantity(col, ["mins"]),
        duration_cases,
    )


def test_division_by_zero_returns_null(spark):
    percent_cases = {0: None, 4: 25.0 * 2**62}
    assert_function_outputs(
        spark, "int", lambda col: numbers.percent(F.lit(2**62), col), percent_cases
    )
    division_cases = {0: None, 3: 66, -3: -66}
    assert_function_outputs(
        spark,
        "int",
        lambda col: numbers.integer_divide(F.lit(200), col),
        division_cases,
    )
