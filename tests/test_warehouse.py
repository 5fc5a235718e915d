"""Test warehouse rebuilds, incremental loads and failure recovery."""

from datetime import date

import pytest

from tallyhouse.plans.telemetry import audit, jobs, sql
from tallyhouse.plans.telemetry.feeds import FEEDS
from tallyhouse.plans.telemetry.warehouse import Warehouse
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    parse_ts,
    counting_reads,
    failing_commit,
    count_parquet_rows,
    run_sql,
    write_tables,
)

SQL_BY_FACT = {
    "fact_sessions": sql.LOAD_SESSION_FACTS,
    "fact_ftue": sql.LOAD_FTUE_FACTS,
    "fact_toy_unlock": sql.LOAD_UNLOCK_FACTS,
}
SQL_BY_OBJECT = {
    **SQL_BY_FACT,
    "dim_users": sql.LOAD_USER_DIMENSION,
    "dim_ftue_steps": sql.LOAD_STEP_DIMENSION,
    "vw_sessions_week1": sql.WEEK1_ACTIVITY,
    "vw_ftue_progress": sql.STEP_PROGRESS,
    "vw_retention_cohort": sql.COHORT_RETENTION,
    "vw_funnel_conversion": sql.FUNNEL_CONVERSION,
    "vw_daily_sessions": f"SELECT * EXCLUDE (avg_session_length) FROM ({sql.DAILY_ACTIVITY})",
    "vw_avg_session_length": sql.AVG_SESSION_LENGTH,
    "vw_toy_unlock_summary": sql.UNLOCK_SUMMARY,
    "vw_retention_by_ftue": sql.RETENTION_BY_ONBOARDING,
    "vw_platform_comparison": sql.PLATFORM_COMPARISON,
    "vw_hourly_sessions_heatmap": sql.ACTIVITY_HEATMAP,
    "vw_user_features": sql.USER_FEATURES,
}


def assert_reject_counts_match(warehouse, data_dir):
    totals_sql = f"""
        SELECT source_table, sum(rejected_rows) FROM ({sql.STAGING_RECONCILIATION}) GROUP BY 1"""
    expected = dict(zip(*run_sql(data_dir, totals_sql).to_pydict().values()))
    assert {feed: df.count() for feed, df in warehouse.rejects().items()} == expected


def test_build_recovers_from_failed_commit_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    with failing_commit("fact_ftue", batch=1):
        jobs.build_warehouse(spark, messy_dir, str(tmp_path))
    for _ in range(2):
        jobs.build_warehouse(spark, messy_dir, str(tmp_path))

    for name, statement in SQL_BY_OBJECT.items():
        assert_results_equal(
            spark.sql(f"SELECT * FROM {name}"), run_sql(messy_dir, statement)
        )
    store = Store(spark, str(tmp_path))
    assert_results_equal(
        store.read("audit_bad_values"), run_sql(messy_dir, sql.PROFILE_QUALITY)
    )
    assert_results_equal(
        store.read("audit_repeated_keys"), run_sql(messy_dir, sql.FIND_DUPLICATE_KEYS)
    )
    assert_reject_counts_match(Warehouse(store), messy_dir)


def test_backfill_recovers_from_failed_commit_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    cutoff_dates = [date(2024, 2, 12), date(2024, 3, 10), date(2024, 4, 1)]
    with failing_commit("fact_sessions", batch=3):
        jobs.backfill(spark, messy_dir, str(tmp_path), cutoff_dates)
    with pytest.raises(ValueError, match="batch 3 was interrupted"):
        jobs.load_batch(spark, messy_dir, str(tmp_path), batch=4)
    for _ in range(2):
        jobs.backfill(spark, messy_dir, str(tmp_path), cutoff_dates)

    warehouse = Warehouse(Store(spark, str(tmp_path)))
    for name, statement in SQL_BY_FACT.items():
        assert_results_equal(warehouse.tables()[name], run_sql(messy_dir, statement))
    assert_reject_counts_match(warehouse, messy_dir)


def test_loads_from_catalog_tables_and_exposes_views_to_new_session(
    spark, small_dir, tmp_path
):
    for feed in FEEDS:
        RawTables(spark, small_dir).read(feed.name).write.saveAsTable(feed.name)
    Warehouse(Store(spark, str(tmp_path))).load(1, spark.table)

    statement = "SELECT * FROM vw_retention_cohort"
    result_df = jobs.query_warehouse(spark.newSession(), str(tmp_path), statement)
    assert_results_equal(result_df, run_sql(small_dir, sql.COHORT_RETENTION))
    assert (
        result_df.sparkSession.table("rejected_ftue")
        .filter("violations = 'foreign_key'")
        .count()
        > 0
    )
    with pytest.raises(ValueError, match="not the output folder"):
        jobs.query_warehouse(spark, str(tmp_path / "mistyped"), statement)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that loads a monthly batch, received on the 1st of that month in 2024."""

    def load_month(month, **feeds):
        received_at = parse_ts(f"2024-{month:02}-01")
        rows_by_feed = {
            feed: [(*row, received_at) for row in rows] for feed, rows in feeds.items()
        }
        batch_dir = write_tables(tmp_path / f"delivery-{month}", **rows_by_feed)
        jobs.load_batch(spark, batch_dir, str(tmp_path / "warehouse"), batch=month)
        return Warehouse(Store(spark, str(tmp_path / "warehouse")))

    return load_month


def make_launch(user_id, session_id, day, time_spent):
    return user_id, session_id, f"2024-01-{day:02}", None, time_spent, None


def test_existing_users_and_step_ids_are_immutable(deliver):
    def make_step(name, order):
        return "a", name, "start", order, "2024-01-09", 0

    deliver(1, installs=[("a", "ios", "2024-01-09")], ftue=[make_step("tour", 2)])
    warehouse = deliver(
        2,
        installs=[("a", "web", "2024-01-02"), ("b", "tv", "2024-01-03")],
        ftue=[make_step("tour", 2), make_step("tour", 3), make_step("intro", 1)],
    )
    expected_users = [("a", "ios", date(2024, 1, 9)), ("b", "tv", date(2024, 1, 3))]
    assert_rows_equal(warehouse.users.read(), expected_users)
    assert_rows_equal(
        warehouse.steps.read(), [(1, "tour", 2), (2, "intro", 1), (3, "tour", 3)]
    )


def test_late_rows_update_facts_without_rewriting_unaffected_batches(spark, deliver):
    def read_sessions(warehouse):
        return warehouse.sessions.read().select("usr_id", "session_id", "time_spent")

    deliver(
        1,
        installs=[("a", "ios", "2024-01-01")],
        launch_resume=[make_launch("a", 1, 9, 10)],
    )
    deliver(2, launch_resume=[make_launch("b", 1, 9, 20)])
    deliver(3, launch_resume=[make_launch("a", 2, 9, 30)])
    before = deliver(4, launch_resume=[make_launch("a", 3, 9, 40)])
    assert_rows_equal(read_sessions(before), [("a", 1, 10), ("a", 2, 30), ("a", 3, 40)])
    reader = spark.newSession()
    assert_results_equal(
        reader.sql("SELECT * FROM fact_sessions"), before.sessions.read()
    )

    earlier_valid = make_launch("a", 1, 5, 11)
    earlier_invalid = make_launch("a", 2, 5, None)
    installs = [("b", "web", "2024-01-01")]
    deliver(5, installs=installs, launch_resume=[earlier_valid, earlier_invalid])
    after = deliver(6, launch_resume=[make_launch("a", 2, 7, 31)])
    assert_rows_equal(read_sessions(after), [("a", 1, 11), ("b", 1, 20), ("a", 3, 40)])
    assert_rows_equal(
        after.sessions.rejected().select("session_id", "violations"), [(2, "not_null")]
    )
    assert any("batch=4/" in file for file in read_sessions(after).inputFiles())
    assert_results_equal(
        reader.sql("SELECT * FROM fact_sessions"), after.sessions.read()
    )
    assert_results_equal(
        reader.sql("SELECT * FROM rejected_launch_resume"), after.sessions.rejected()
    )
    assert_rows_equal(
        after.changes(5),
        [
            ("dim_users", "loaded", 1),
            ("fact_sessions", "loaded", 2),
            ("fact_sessions", "rejected", 1),
            ("fact_sessions", "retracted", 3),
        ],
    )
    assert_rows_equal(after.changes(6), [])


def test_merge_retracts_changed_rows_once_and_keeps_null_key_duplicates(deliver):
    duplicate_row = make_launch("a", 1, 9, 10)
    null_key_row = make_launch("b", None, 9, 40)
    orphan_rows = [
        make_launch("b", 1, 9, 20),
        make_launch("b", 2, 9, 30),
        null_key_row,
        null_key_row,
    ]
    deliver(
        1,
        installs=[("a", "ios", "2024-01-01")],
        launch_resume=[duplicate_row, *orphan_rows],
    )
    late_rows = [
        duplicate_row,
        duplicate_row,
        make_launch("b", 1, 5, 21),
        orphan_rows[1],
        null_key_row,
        make_launch(None, 1, 9, 50),
    ]
    warehouse = deliver(
        2, installs=[("b", "web", "2024-01-01")], launch_resume=late_rows
    )

    loaded_df = warehouse.sessions.read().select("usr_id", "session_id", "time_spent")
    assert_rows_equal(loaded_df, [("a", 1, 10), ("b", 1, 21), ("b", 2, 30)])
    rejected_df = warehouse.sessions.rejected().select("session_id", "violations")
    assert_rows_equal(rejected_df, [(None, "not_null")] * 3)
    batch_df = warehouse.sessions.table.read_batch(2)
    assert_rows_equal(
        batch_df.select("status", "session_id", "time_spent", "voids"),
        [
            ("loaded", 1, 21, None),
            ("loaded", 2, 30, None),
            *[("rejected", None, 40, None)] * 3,
            *[("retracted", session_id, None, 1) for session_id in (1, 2, None)],
        ],
    )


def test_backfill_scans_feed_once_per_batch_and_leaves_no_persisted_rdds(
    spark, tmp_path
):
    launches = [
        (*make_launch("a", month, 9, 10), parse_ts(f"2024-0{month}-15"))
        for month in (1, 2)
    ]
    raw_dir = write_tables(tmp_path / "raw", launch_resume=launches)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with counting_reads(spark, "launch_resume") as rows_read:
        jobs.backfill(spark, raw_dir, str(tmp_path / "out"), [date(2024, 2, 1)])
    assert rows_read.value == 2 * len(launches)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_rebuild_scans_launches_once_and_keeps_null_key_duplicates(spark, tmp_path):
    rows = [
        make_launch("a", 1, 9, 10),
        make_launch("a", None, 9, 20),
        make_launch(None, 1, 9, 30),
    ] * 2
    for _ in range(2):
        write_tables(
            tmp_path / "raw",
            launch_resume=[(*row, parse_ts("2024-02-01")) for row in rows],
        )
    raw_tables = RawTables(spark, write_single_install(tmp_path / "raw", "a"))
    warehouse = Warehouse(Store(spark, str(tmp_path / "out")))
    with counting_reads(spark, "launch_resume") as rows_read:
        warehouse.rebuild(raw_tables.read)
    assert_rows_equal(
        warehouse.sessions.read().select("session_id", "time_spent"), [(1, 10)]
    )
    assert_rows_equal(
        warehouse.sessions.rejected().select("session_id", "time_spent"),
        [(None, 20)] * 4,
    )
    assert rows_read.value == 2 * len(rows)


def write_single_install(data_dir, user_id, received="2024-01-05"):
    return write_tables(
        data_dir, installs=[(user_id, "ios", "2024-01-01", parse_ts(received))]
    )


def test_reusing_batch_number_raises_unless_rows_are_identical(spark, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    batch_dir = write_single_install(tmp_path / "b", "b")
    jobs.build_warehouse(spark, write_single_install(tmp_path / "a", "a"), output_dir)
    with pytest.raises(
        ValueError, match="taken by other rows; the next free number is 2"
    ):
        jobs.load_batch(spark, batch_dir, output_dir, batch=1)
    for replay_dir in (batch_dir, write_single_install(tmp_path / "b again", "b")):
        assert_rows_equal(
            jobs.load_batch(spark, replay_dir, output_dir, 2),
            [("dim_users", "loaded", 1)],
        )
    with pytest.raises(ValueError, match="taken by other rows"):
        jobs.load_batch(
            spark, write_single_install(tmp_path / "c", "c"), output_dir, batch=2
        )
    assert_rows_equal(spark.sql("SELECT usr_id FROM dim_users"), [("a",), ("b",)])


def test_backfill_retry_with_different_cutoff_dates_raises(spark, tmp_path):
    write_single_install(tmp_path / "raw", "a", received="2024-01-05")
    raw_dir = write_single_install(tmp_path / "raw", "b", received="2024-02-05")
    output_dir = str(tmp_path / "out")
    with failing_commit("fact_ftue", batch=1):
        jobs.backfill(spark, raw_dir, output_dir, [date(2024, 2, 1)])
    with pytest.raises(ValueError, match="batch 1 is taken by other rows"):
        jobs.backfill(spark, raw_dir, output_dir, [date(2024, 3, 1)])


def test_rebuild_from_corrected_feeds_matches_fresh_build(spark, tmp_path):
    def write_feeds(dir_name, installs, steps):
        rows_by_feed = {
            "installs": [(user, "ios", day) for user, day in installs.items()],
            "ftue": [("a", step, "finish", 1, "2024-01-09", 5) for step in steps],
            "launch_resume": [
                make_launch("a", 1, 9, 10),
                make_launch("gone", 1, 9, 10),
            ],
        }
        tables = {
            name: [(*row, parse_ts("2024-02-01")) for row in rows]
            for name, rows in rows_by_feed.items()
        }
        return write_tables(tmp_path / dir_name, **tables)

    faulty_dir = write_feeds(
        "faulty", {"a": "2024-01-09", "gone": "2024-01-09"}, ["tour", "tuor"]
    )
    corrected_dir = write_feeds("corrected", {"a": "2024-01-08"}, ["tour"])
    for source_dir in (faulty_dir, corrected_dir):
        jobs.build_warehouse(spark, source_dir, str(tmp_path / "it's a warehouse"))
    reader = spark.newSession()
    for name, statement in SQL_BY_OBJECT.items():
        assert_results_equal(
            reader.sql(f"SELECT * FROM {name}"), run_sql(corrected_dir, statement)
        )
    assert_rows_equal(reader.table("vw_user_features"), [("a", 1, 10, 1, 0)])


def test_nothing_is_loaded_if_an_audit_fails(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(audit, "profile_quality", lambda raw: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.build_warehouse(spark, small_dir, str(tmp_path))
    assert Warehouse(Store(spark, str(tmp_path))).next_batch() == 1


def test_incremental_daily_load_has_low_write_amplification(
    spark, sample_dir, tmp_path
):
    def make_feed_reader(date_filter):
        raw_tables = RawTables(spark, sample_dir)
        return lambda feed: raw_tables.read(feed).filter(
            f"date(received_at) {date_filter}"
        )

    warehouse = Warehouse(Store(spark, str(tmp_path)))
    read_last_day = make_feed_reader("= '2024-02-29'")
    warehouse.load(1, make_feed_reader("< '2024-02-29'"))
    initial_row_count = count_parquet_rows(tmp_path)
    warehouse.load(2, read_last_day)
    assert (
        0
        < count_parquet_rows(tmp_path) - initial_row_count
        <= 1.2 * sum(read_last_day(feed.name).count() for feed in FEEDS)
    )
