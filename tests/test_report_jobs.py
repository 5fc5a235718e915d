"""CLI tests for the report jobs: the tables they write, and that a rerun overwrites them."""

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.delivery import sql as delivery
from tallyhouse.plans.housing import sql as housing
from tallyhouse.plans.loyalty import sql as loyalty
from tallyhouse.plans.outbreak import sql as outbreak
from tallyhouse.sources.store import Store
from tests.support import assert_results_equal, run_sql

# Reference SQL for output tables that have no SQL constant of the same name.
REFERENCE_SQL = {
    "enriched_sales": loyalty.ENRICH_SALES,
    "customer_totals": loyalty.LOYALTY_REPORT_JOB,
    "lines": delivery.CLEAN_ORDER_LINES,
    "runs": f"{delivery.WITH_ITEMS} FROM runs",
    "recipe_toppings": delivery.EXPLODE_RECIPES,
    "line_options": delivery.EXPLODE_LINE_OPTIONS,
    "ratings": delivery.LOAD_RATINGS,
    "rejected_ratings": """
        SELECT order_id, rating, concat_ws(',', if(order_id IS NULL, 'not_null', NULL),
                                           if(rating BETWEEN 1 AND 5, NULL, 'range')) AS violations
        FROM runner_orders WHERE rating IS NOT NULL AND violations <> ''""",
    "headline_figures": delivery.DELIVERY_ANALYTICS_JOB,
    "daily_series": outbreak.OUTBREAK_CLEANING_JOB,
    "property_sales": housing.HOUSING_CLEANING_JOB,
}


@pytest.mark.parametrize(
    ("job", "statements", "table_count"),
    [
        ("loyalty-reports", loyalty, 10),
        ("delivery-reports", delivery, 26),
        ("outbreak-reports", outbreak, 6),
        ("clean-outbreak", outbreak, 1),
        ("clean-housing", housing, 1),
    ],
)
def test_rerun_overwrites_all_tables(
    spark, small_dir, messy_dir, tmp_path, job, statements, table_count
):
    for input_dir in (small_dir, messy_dir):
        main([job, input_dir, str(tmp_path)])

    tables = [path.name for path in tmp_path.iterdir() if path.is_dir()]
    assert len(tables) == table_count
    for table in tables:
        statement = REFERENCE_SQL.get(table) or getattr(statements, table.upper())
        assert_results_equal(
            Store(spark, str(tmp_path)).read(table), run_sql(messy_dir, statement)
        )


@pytest.mark.parametrize(
    ("arguments", "column"),
    [
        (["load-batch", "7", "--publish-in", "elsewhere"], "row_count"),
        (["backfill", "2024-03-01"], "load_batch"),
        (["stream-points", "--max-files", "1"], "sale_count"),
    ],
)
def test_jobs_accept_cli_options(spark, small_dir, tmp_path, capsys, arguments, column):
    job, *options = arguments
    main([job, small_dir, str(tmp_path), *options])
    assert column in capsys.readouterr().out
