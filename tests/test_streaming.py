"""Test that streaming output is unaffected by arrival order, batching, failures and restarts."""

import pytest

from tallyhouse.sources import batched
from tallyhouse.sources.files import Folder
from tallyhouse.sources.store import Store
from tallyhouse.streaming import shop, sql, telemetry
from tallyhouse.streaming.history import HourlyHistory
from tests.messy import generate_messy_tables
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    parse_ts,
    failing_commit,
    make_df,
    count_parquet_rows,
    run_sql,
    write_tables,
)

SQL_BY_JOB = {
    telemetry.SessionUpsert: sql.STREAM_SESSION_UPSERT,
    telemetry.QualityMonitor: sql.STREAM_QUALITY_MONITOR,
    telemetry.HourlyActivity: sql.STREAM_HOURLY_ACTIVITY,
    telemetry.OnboardingState: sql.STREAM_ONBOARDING_STATE,
    shop.OrderPickups: sql.STREAM_ORDER_PICKUPS,
    shop.LoyaltyPoints: sql.STREAM_LOYALTY_POINTS,
}
STREAMED_TABLES = ("launch_resume", "ftue", "customer_orders", "runner_orders")


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_with_out_of_order_rows_and_failed_commit(spark, tmp_path, job):
    tables = generate_messy_tables(seed=11)
    source = write_tables(
        tmp_path / "in", menu=tables["menu"], signups=tables["signups"]
    )

    def write_chunk(index):
        write_tables(
            tmp_path / "in",
            **{name: tables[name][index::4] for name in STREAMED_TABLES},
        )

    def create_job():
        return job(spark, source, str(tmp_path / "out"), max_files=1)

    write_chunk(0)
    write_chunk(1)
    assert_results_equal(create_job().catch_up(), run_sql(source, SQL_BY_JOB[job]))

    write_chunk(2)
    write_chunk(3)
    failing_job = create_job()
    with failing_commit(failing_job.table.name, failing_job.table.next_batch()):
        failing_job.catch_up()
    for _ in range(2):
        assert_results_equal(create_job().catch_up(), run_sql(source, SQL_BY_JOB[job]))


def test_running_stream_upserts_session_and_quarantines_invalid_rows(spark, tmp_path):
    def launch(time, session=1):
        return "a", session, time, None, 5, None, parse_ts("2024-06-01")

    source = write_tables(tmp_path / "in", launch_resume=[launch("2024-05-31")])
    job = telemetry.SessionUpsert(spark, source, str(tmp_path / "out"))
    invalid_rows = [launch("yesterday"), launch("2024-01-01", session=None)]
    job.catch_up()
    write_tables(tmp_path / "in", launch_resume=[launch("2009-01-01"), *invalid_rows])
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_rows_equal(job.table.read(), [("a", 1, parse_ts("2009-01-01"), 5, None)])
    finally:
        query.stop()
    assert_rows_equal(job.set_aside.read(), invalid_rows)


def test_per_batch_work_stays_bounded_over_many_batches(spark, tmp_path, monkeypatch):
    table = telemetry.SessionUpsert(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).table
    columns = [
        "md5(string(id)) usr_id",
        "id session_id",
        "TIMESTAMP_NTZ '2024-06-01' event_time",
    ]
    max_live_folders = 0
    for batch in range(110):
        table.write(
            batch, spark.range(300 * batch, 300 * batch + 300, 1, 1).selectExpr(columns)
        )
        # Disable directory listing: only the first batch may list the table's folders.
        monkeypatch.setattr(Folder, "find", None)
        max_live_folders = max(max_live_folders, len(table.live_folders()))
    assert max_live_folders <= 2 * batched.FOLDERS_PER_MERGE
    assert table.read().count() == 110 * 300
    assert count_parquet_rows(tmp_path / "out") <= 3 * 110 * 300


def test_late_rows_read_only_affected_and_adjacent_hours(spark, tmp_path):
    def make_hourly_df(hour_indices):
        return make_df(
            spark, "n int, hour bigint", [(1, hour) for hour in hour_indices]
        )

    history = HourlyHistory(Store(spark, str(tmp_path)), "history", "n int")
    history.add(0, make_hourly_df(range(-5, 2_000)))
    late_hours = [-3, *range(100, 1_900, 20)]
    nearby_df = history.near(1, make_hourly_df(late_hours), hours=1)
    assert_rows_equal(
        nearby_df, [(1, hour + shift) for hour in late_hours for shift in (-1, 0, 1)]
    )
    assert_rows_equal(history.near(1, make_hourly_df([])), [])


def test_deduplicates_redelivered_sessions(spark, tmp_path):
    launch = "a", 1, "2024-06-01 10:00:00", None, 5, None, parse_ts("2024-06-01 11:00")
    for _ in range(3):
        source = write_tables(tmp_path / "in", launch_resume=[launch] * 2)
    job = telemetry.HourlyActivity(spark, source, str(tmp_path / "out"), max_files=1)
    assert_rows_equal(job.catch_up(), [(parse_ts("2024-06-01 10:00"), 1, 1)])
    assert job.history.table.read().count() == 1
