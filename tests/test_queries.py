"""Every query has a sound plan, and returns what its SQL does on typical, messy and no rows."""

import re
from functools import partial
from importlib import import_module

import pytest

from tallyhouse.sources.catalog import new_session_for_database
from tallyhouse.threads import run_concurrently
from tests.support import QUERIES, assert_results_equal, get_physical_plan, run_sql

QUERIES_WITHOUT_SQL = {
    "approx_active_users",
    "approx_key_profile",
    "approx_session_percentiles",
    "delivery_duration_model",
    "retention_model",
    "topping_demand_forecast",
    "user_segments",
}


def assert_scalable_plan(result):
    """Nothing pairs all rows, leaves the JVM, or passes a whole table through one window."""
    plan = get_physical_plan(result)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    unpartitioned_windows = re.findall(
        r"windowspecdefinition\((\w+)#\w+ (?:ASC|DESC)", plan
    )
    assert set(unpartitioned_windows) <= {"_partition"}


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, messy_dir, empty_dir):
    """A session for each set of tables, so that all can run at once without sharing views."""
    folders = {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}
    return {
        data_dir: new_session_for_database(spark, database)
        for database, data_dir in folders.items()
    }


@pytest.mark.parametrize(
    "query", [q for q in QUERIES if q.__name__ not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_its_sql(sessions, empty_dir, query):
    statement = getattr(
        import_module("..sql", query.__module__), query.__name__.upper()
    )

    def check(data_dir):
        expected = run_sql(data_dir, statement)
        assert expected.num_rows > 0 or data_dir == empty_dir
        result = query(sessions[data_dir], data_dir)
        assert_scalable_plan(result)
        assert_results_equal(result, expected)

    run_concurrently(*[partial(check, data_dir) for data_dir in sessions])


@pytest.mark.parametrize(
    "query", [q for q in QUERIES if q.__name__ in QUERIES_WITHOUT_SQL]
)
def test_estimates_and_models_have_sound_plans(spark, small_dir, query):
    assert_scalable_plan(query(spark, small_dir))
