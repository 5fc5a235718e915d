"""Tests for publishing to the shared database and reading it from another session."""

from datetime import date

from tallyhouse.cli import main
from tallyhouse.plans.loyalty.sql import ENRICH_SALES
from tallyhouse.plans.outbreak.sql import CUMULATIVE_COVERAGE
from tallyhouse.plans.publishing.jobs import publish_catalog
from tallyhouse.plans.publishing.sql import CATALOG_PUBLISH_JOB
from tallyhouse.plans.telemetry.sql import LOAD_FTUE_FACTS
from tallyhouse.plans.telemetry.warehouse import Warehouse
from tallyhouse.sources.catalog import count_rows, new_session_for_database
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store
from tests.support import (
    assert_results_equal,
    parse_ts,
    counting_reads,
    get_physical_plan,
    run_sql,
    write_tables,
)


def test_publishing_is_idempotent(spark, messy_dir, tmp_path):
    for _ in range(2):
        main(["publish-catalog", messy_dir, str(tmp_path), "shared", "2024-03-01"])
    assert spark.catalog.currentDatabase() == "default"

    coverage_sql = f"SELECT * EXCLUDE (percent_vaccinated) FROM ({CUMULATIVE_COVERAGE})"
    statements = {
        "enriched_sales": ENRICH_SALES,
        "percent_population_vaccinated": coverage_sql,
        "fact_ftue": LOAD_FTUE_FACTS,
    }
    for name, statement in statements.items():
        assert_results_equal(
            spark.newSession().table(f"shared.{name}"), run_sql(messy_dir, statement)
        )


def test_each_load_scans_source_once_despite_duplicate_and_null_keys(spark, tmp_path):
    early = parse_ts("2024-02-15")
    late = parse_ts("2024-03-15")
    keys = [("a", 1), ("a", 1), ("a", None), (None, 2), ("b", 1)]
    launches = [
        (*key, "2024-01-09", None, 5, None, day)
        for key in keys
        for day in (early, late)
    ]
    installs = [("a", "ios", "2024-01-08", early), ("b", "web", "2024-01-08", late)]
    raw_dir = write_tables(tmp_path / "raw", installs=installs, launch_resume=launches)
    with counting_reads(spark, "launch_resume") as rows_read:
        result = publish_catalog(
            spark, raw_dir, str(tmp_path / "out"), "counted", [date(2024, 3, 1)]
        )
    assert_results_equal(result, run_sql(raw_dir, CATALOG_PUBLISH_JOB))
    assert rows_read.value == 2 * len(launches)


def test_counting_multiple_views_scans_fact_sessions_once(spark, messy_dir, tmp_path):
    session = new_session_for_database(spark, "together")
    warehouse = Warehouse(Store(session, str(tmp_path)))
    warehouse.rebuild(RawTables(session, messy_dir).read)
    warehouse.publish()

    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    views = [
        "vw_daily_sessions",
        "vw_retention_cohort",
        "vw_retention_by_ftue",
        "vw_user_features",
    ]
    counts = count_rows(session, dict.fromkeys(views, "view"), "together")
    assert get_physical_plan(counts).count("together.fact_sessions_files[") == 1
