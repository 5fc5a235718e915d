"""Reference implementations of the telemetry queries in plain DuckDB SQL over the raw tables.

These statements favour readability over performance; the tests compare the Spark results to them.
"""

from tallyhouse.functions.sql import normalize_label, parse_timestamp

_NORMALIZED_STAGE = normalize_label("ftue_stage")

# CTEs that assign each raw row a load status (`fate`) and build the star schema from loaded rows.
_STAR_CTES = f"""
WITH typed_installs AS (
    SELECT *, {parse_timestamp("install_time")} AS happened,
           usr_id IS NULL OR happened IS NULL AS invalid,
           platform IS NULL AS has_null,
           coalesce(length(platform) > 20 OR length(usr_id) > 50, false) AS too_long
    FROM installs
), checked_installs AS (
    SELECT *, CASE WHEN invalid THEN 'invalid' WHEN has_null OR too_long THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY usr_id, invalid, has_null OR too_long
                                ORDER BY happened, platform, received_at) > 1 THEN 'duplicate'
        ELSE 'loaded' END AS fate
    FROM typed_installs
), users AS (
    SELECT usr_id, platform, happened::DATE AS install_date
    FROM checked_installs WHERE fate = 'loaded'
), typed_launches AS (
    SELECT *, {parse_timestamp("client_time")} AS event_time,
           {parse_timestamp("event_client_time_local")} AS local_time,
           usr_id IS NULL OR event_time IS NULL OR coalesce(time_spent < 0, false) AS invalid,
           session_id IS NULL OR time_spent IS NULL AS has_null,
           length(usr_id) > 50 AS too_long, false AS out_of_range
    FROM launch_resume
), typed_onboarding AS (
    SELECT *, {parse_timestamp("client_time")} AS event_time,
           usr_id IS NULL OR event_time IS NULL OR action_order IS NULL
               OR coalesce(time_spent < 0, false) AS invalid,
           ftue_steps IS NULL OR ftue_stage IS NULL OR time_spent IS NULL AS has_null,
           length(usr_id) > 50 OR length(ftue_steps) > 100 OR length(ftue_stage) > 50 AS too_long,
           action_order NOT BETWEEN 0 AND 255 AS out_of_range
    FROM ftue
), typed_unlocks AS (
    SELECT *, {parse_timestamp("client_time")} AS event_time,
           usr_id IS NULL OR event_time IS NULL OR coalesce(toy_amount < 0, false) AS invalid,
           session_id IS NULL OR toy_amount IS NULL OR toy_name IS NULL OR isnewtoy IS NULL
               AS has_null,
           length(usr_id) > 50 OR length(toy_name) > 100 OR length(unlock_cause) > 100
               OR length(toy_unlocked_method) > 50 AS too_long,
           toy_amount > 32767 AS out_of_range
    FROM toy_unlock
), ranked_events AS (
    SELECT 'launch_resume' AS source_table, *, session_id IS NOT NULL AND row_number() OVER (
        PARTITION BY usr_id, session_id, invalid
        ORDER BY event_time, time_spent, time_between_sessions, local_time, received_at) > 1
        AS duplicate
    FROM typed_launches
    UNION ALL BY NAME
    SELECT 'ftue' AS source_table, *,
        ftue_steps IS NOT NULL AND ftue_stage IS NOT NULL AND row_number() OVER (
        PARTITION BY usr_id, ftue_steps, action_order, ftue_stage, invalid
        ORDER BY event_time, time_spent, received_at) > 1 AS duplicate
    FROM typed_onboarding
    UNION ALL BY NAME
    SELECT 'toy_unlock' AS source_table, *,
        session_id IS NOT NULL AND toy_name IS NOT NULL AND row_number() OVER (
        PARTITION BY usr_id, session_id, toy_name, invalid
        ORDER BY event_time, toy_amount, unlock_cause, isnewtoy, toy_unlocked_method, received_at)
        > 1 AS duplicate
    FROM typed_unlocks
), checked_events AS (
    SELECT *, usr_id NOT IN (SELECT usr_id FROM users) AS orphan FROM ranked_events
), fated_events AS (
    SELECT *, CASE WHEN invalid THEN 'invalid' WHEN duplicate THEN 'duplicate'
        WHEN orphan OR has_null OR too_long OR out_of_range THEN 'rejected'
        ELSE 'loaded' END AS fate
    FROM checked_events
), steps AS (
    SELECT DISTINCT ftue_steps, action_order::SMALLINT AS action_order FROM typed_onboarding
    WHERE NOT invalid AND length(ftue_steps) <= 100 AND NOT out_of_range
), sessions AS (
    SELECT usr_id, session_id, event_time, time_spent, time_between_sessions
    FROM fated_events WHERE source_table = 'launch_resume' AND fate = 'loaded'
), onboarding AS (
    SELECT usr_id, ftue_steps, ftue_stage, action_order::SMALLINT AS action_order, event_time,
           time_spent
    FROM fated_events WHERE source_table = 'ftue' AND fate = 'loaded'
), unlocks AS (
    SELECT usr_id, session_id, event_time, toy_amount::SMALLINT AS toy_amount, toy_name,
           unlock_cause, isnewtoy AS is_new_toy, toy_unlocked_method
    FROM fated_events WHERE source_table = 'toy_unlock' AND fate = 'loaded'
)"""

# Metric CTEs, each named after the corresponding warehouse view.
_VIEW_CTES = f"""{_STAR_CTES}, dated_sessions AS (
    SELECT *, (event_time::DATE - install_date)::INT AS day_since_install
    FROM sessions JOIN users USING (usr_id)
), vw_daily_sessions AS (
    SELECT usr_id, day_since_install, count(DISTINCT session_id) AS session_count,
           sum(time_spent)::BIGINT AS total_play_time, avg(time_spent) AS avg_session_length
    FROM dated_sessions WHERE day_since_install BETWEEN 0 AND 14 GROUP BY ALL
), vw_sessions_week1 AS (
    SELECT * EXCLUDE (avg_session_length) FROM vw_daily_sessions WHERE day_since_install < 7
), vw_avg_session_length AS (
    SELECT usr_id, day_since_install, avg_session_length FROM vw_daily_sessions
), vw_ftue_progress AS (
    SELECT usr_id, ftue_steps, min(event_time) FILTER ({_NORMALIZED_STAGE} = 'start') AS start_time,
           max(event_time) FILTER ({_NORMALIZED_STAGE} = 'finish') AS finish_time
    FROM onboarding GROUP BY ALL
), vw_retention_cohort AS (
    SELECT *, ((20000 * retained_users + total_users) // (2 * total_users)) / 100 AS retention_pct
    FROM (SELECT install_date, day_since_install, count(DISTINCT usr_id) AS retained_users
          FROM dated_sessions WHERE day_since_install IN (1, 7, 14) GROUP BY ALL)
    JOIN (SELECT install_date, count(*) AS total_users FROM users GROUP BY ALL) USING (install_date)
), funnel_stages(stage_number, stage) AS (
    VALUES (1, 'Install'), (2, 'Launch'), (3, 'FTUE Start'), (4, 'FTUE Finish'), (5, 'Toy Unlock')
), funnel_events AS (
    SELECT usr_id, 1 AS stage_number, install_date::TIMESTAMP AS event_time FROM users
    UNION ALL SELECT usr_id, 2, event_time FROM sessions
    UNION ALL SELECT usr_id, 2 + list_position(['start', 'finish'], {_NORMALIZED_STAGE}), event_time
              FROM onboarding
    UNION ALL SELECT usr_id, 5, event_time FROM unlocks
), vw_funnel_conversion AS (
    SELECT stage, reached AS users,
           ((20000 * reached + installed) // nullif(2 * installed, 0)) / 100 AS conversion_pct
    FROM (SELECT stage, count(DISTINCT usr_id) AS reached, (SELECT count(*) FROM users) AS installed
          FROM funnel_stages LEFT JOIN funnel_events USING (stage_number) GROUP BY stage)
), vw_toy_unlock_summary AS (
    SELECT usr_id, count(event_time) AS total_toys_unlocked,
           (epoch(date_trunc('second', min(event_time))) - epoch(min(install_date)))::BIGINT
               AS time_to_first_unlock,
           avg(toy_amount) AS avg_toy_amount
    FROM users LEFT JOIN unlocks USING (usr_id) GROUP BY usr_id
), completion AS (
    SELECT usr_id, (count(DISTINCT ftue_steps) = (SELECT count(*) FROM steps))::INT AS ftue_complete
    FROM onboarding WHERE {_NORMALIZED_STAGE} = 'finish' GROUP BY usr_id
), vw_retention_by_ftue AS (
    SELECT *, if(day_since_install = 1, users_active, 0) AS day1_retained,
           if(day_since_install = 7, users_active, 0) AS day7_retained,
           if(day_since_install = 14, users_active, 0) AS day14_retained
    FROM (SELECT day_since_install, ftue_complete, count(*) AS users_active
          FROM vw_daily_sessions JOIN completion USING (usr_id)
          WHERE day_since_install IN (1, 7, 14) GROUP BY ALL)
), vw_platform_comparison AS (
    SELECT platform, count(DISTINCT usr_id) AS total_users,
           sum(session_count)::BIGINT AS total_sessions,
           sum(total_play_time)::BIGINT AS total_play_time,
           avg(avg_session_length) AS avg_session_length,
           (sum(total_toys_unlocked) // count(*))::BIGINT AS avg_toys_per_user
    FROM users JOIN vw_toy_unlock_summary USING (usr_id) LEFT JOIN vw_daily_sessions USING (usr_id)
    GROUP BY platform
), vw_hourly_sessions_heatmap AS (
    SELECT (dayofweek(event_time) + 1)::INT AS weekday, hour(event_time)::INT AS hour_of_day,
           count(DISTINCT session_id) AS session_count
    FROM sessions GROUP BY ALL
), vw_user_features AS (
    SELECT usr_id, coalesce(session_count, 0) AS sessions_day1,
           coalesce(total_play_time, 0) AS time_day1,
           coalesce(ftue_complete, 0) AS ftue_completed_flag,
           (usr_id IN (SELECT usr_id FROM unlocks))::INT AS toy_unlocked_flag
    FROM users LEFT JOIN completion USING (usr_id)
    LEFT JOIN (FROM vw_daily_sessions WHERE day_since_install = 1) USING (usr_id)
)"""

_TABLE_SOURCES = {
    "dim_users": "users",
    "dim_ftue_steps": "steps",
    "fact_sessions": "sessions",
    "fact_ftue": "onboarding",
    "fact_toy_unlock": "unlocks",
}
_VIEW_NAMES = (
    "vw_sessions_week1",
    "vw_ftue_progress",
    "vw_retention_cohort",
    "vw_funnel_conversion",
    "vw_daily_sessions",
    "vw_avg_session_length",
    "vw_toy_unlock_summary",
    "vw_retention_by_ftue",
    "vw_platform_comparison",
    "vw_hourly_sessions_heatmap",
    "vw_user_features",
)
_ROW_COUNT_TEMPLATE = (
    " SELECT '{}' AS object_name, '{}' AS object_kind, count(*) AS row_count FROM {} "
)

TELEMETRY_WAREHOUSE_BUILD = _VIEW_CTES + "UNION ALL".join(
    [
        _ROW_COUNT_TEMPLATE.format(name, "table", source)
        for name, source in _TABLE_SOURCES.items()
    ]
    + [_ROW_COUNT_TEMPLATE.format(name, "view", name) for name in _VIEW_NAMES]
)

TELEMETRY_INCREMENTAL_LOAD = f"""{_STAR_CTES}, batched_installs AS (
    SELECT *, 1 + (received_at >= '2024-02-10')::INT + (received_at >= '2024-03-01')::INT
           AS load_batch
    FROM checked_installs WHERE fate IN ('loaded', 'duplicate')
)
SELECT usr_id, platform, happened::DATE AS install_date, load_batch,
       (SELECT count(*) FROM sessions WHERE usr_id = i.usr_id) AS session_rows,
       (SELECT count(*) FROM onboarding WHERE usr_id = i.usr_id) AS ftue_rows,
       (SELECT count(*) FROM unlocks WHERE usr_id = i.usr_id) AS unlock_rows
FROM batched_installs i
QUALIFY row_number() OVER (PARTITION BY usr_id ORDER BY load_batch, happened, platform) = 1"""

PROFILE_QUALITY = f"""{_STAR_CTES}, counts AS (
    SELECT 'installs' AS source_table, count(*) - count(usr_id) AS missing_usr,
           count(*) - count(happened) AS bad_install_time
    FROM typed_installs
    UNION ALL BY NAME
    SELECT 'launch_resume' AS source_table, count(*) - count(usr_id) AS missing_usr,
           count(*) - count(event_time) AS bad_timestamps
    FROM typed_launches
    UNION ALL BY NAME
    SELECT 'ftue' AS source_table, count(*) - count(usr_id) AS missing_usr,
           count(*) - count(event_time) AS bad_timestamps,
           count(*) - count(action_order) AS missing_action_order
    FROM typed_onboarding
    UNION ALL BY NAME
    SELECT 'toy_unlock' AS source_table, count(*) - count(usr_id) AS missing_usr,
           count(*) - count(event_time) AS bad_timestamps,
           count(*) FILTER (toy_amount < 0) AS invalid_toy_amount
    FROM typed_unlocks
)
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source_table)) INTO NAME rule VALUE violations)"""

FIND_DUPLICATE_KEYS = """
SELECT *, count(*) AS occurrences FROM (
    SELECT 'installs' AS source_table, usr_id FROM installs
    UNION ALL BY NAME SELECT 'launch_resume' AS source_table, usr_id, session_id FROM launch_resume
    UNION ALL BY NAME SELECT 'ftue' AS source_table, usr_id, ftue_steps, action_order FROM ftue
    UNION ALL BY NAME
    SELECT 'toy_unlock' AS source_table, usr_id, session_id, toy_name FROM toy_unlock
) GROUP BY ALL HAVING occurrences > 1"""

ARRIVAL_DELAYS = f"""{_STAR_CTES}, delays AS (
    SELECT source_table, (epoch_us(received_at) - epoch_us(event_time)) / 60e6 AS minutes
    FROM (SELECT source_table, received_at, event_time FROM ranked_events
          UNION ALL SELECT 'installs', received_at, happened FROM typed_installs)
    WHERE event_time IS NOT NULL
)
SELECT source_table,
       CASE WHEN minutes < 0 THEN 'clock_ahead' WHEN minutes < 1 THEN 'within_minute'
            WHEN minutes < 60 THEN 'within_hour' WHEN minutes < 1440 THEN 'within_day'
            WHEN minutes < 10080 THEN 'within_week' ELSE 'later' END AS delay_band,
       count(*) AS row_count,
       100 * row_count / sum(row_count) OVER (PARTITION BY source_table) AS share_pct
FROM delays GROUP BY 1, 2"""

CHECK_CONSTRAINTS = f"""{_STAR_CTES}, candidates AS (
    SELECT 'installs' AS source_table, has_null, too_long,
           count(*) OVER (PARTITION BY usr_id) > 1 AS clashes
    FROM (SELECT DISTINCT usr_id, platform, happened::DATE, has_null, too_long
          FROM typed_installs WHERE NOT invalid)
    UNION ALL BY NAME
    SELECT source_table, has_null, too_long, out_of_range, orphan
    FROM fated_events WHERE fate IN ('rejected', 'loaded')
), targets(source_table, table_name) AS (
    VALUES ('installs', 'dim_users'), ('launch_resume', 'fact_sessions'), ('ftue', 'fact_ftue'),
           ('toy_unlock', 'fact_toy_unlock')
), counts AS (
    SELECT table_name, count(*) FILTER (clashes) AS primary_key,
           count(*) FILTER (orphan) AS foreign_key, count(*) FILTER (has_null) AS not_null,
           count(*) FILTER (too_long) AS length, count(*) FILTER (out_of_range) AS "range"
    FROM targets LEFT JOIN candidates USING (source_table) GROUP BY table_name
)
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name))
      INTO NAME constraint_name VALUE violations)"""

STAGING_RECONCILIATION = f"""{_STAR_CTES}
SELECT source_table, received_at::DATE AS received_date, count(*) AS raw_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows
FROM (SELECT source_table, received_at, fate FROM fated_events
      UNION ALL SELECT 'installs', received_at, fate FROM checked_installs)
GROUP BY ALL"""

CLEAN_LAUNCHES = f"""{_STAR_CTES}
SELECT usr_id, session_id, event_time AS client_time, local_time AS event_client_time_local,
       time_spent, time_between_sessions
FROM ranked_events WHERE source_table = 'launch_resume' AND NOT invalid AND NOT duplicate"""

CLEAN_ONBOARDING = f"""{_STAR_CTES}
SELECT usr_id, ftue_steps, ftue_stage, action_order, event_time AS client_time, time_spent
FROM ranked_events WHERE source_table = 'ftue' AND NOT invalid AND NOT duplicate"""

CLEAN_UNLOCKS = f"""{_STAR_CTES}
SELECT usr_id, session_id, event_time AS client_time, toy_amount, toy_name, unlock_cause, isnewtoy,
       toy_unlocked_method
FROM ranked_events WHERE source_table = 'toy_unlock' AND NOT invalid AND NOT duplicate"""

LOAD_USER_DIMENSION = f"{_STAR_CTES} FROM users"
LOAD_STEP_DIMENSION = f"""{_STAR_CTES}
SELECT (row_number() OVER (ORDER BY ftue_steps, action_order))::INT AS ftue_step_id, * FROM steps"""
LOAD_SESSION_FACTS = f"{_STAR_CTES} FROM sessions"
LOAD_FTUE_FACTS = f"{_STAR_CTES} FROM onboarding"
LOAD_UNLOCK_FACTS = f"{_STAR_CTES} FROM unlocks"

WEEK1_ACTIVITY = f"{_VIEW_CTES} FROM vw_sessions_week1"
DAILY_ACTIVITY = f"{_VIEW_CTES} FROM vw_daily_sessions"
AVG_SESSION_LENGTH = f"{_VIEW_CTES} FROM vw_avg_session_length"
STEP_PROGRESS = f"{_VIEW_CTES} FROM vw_ftue_progress"
COHORT_RETENTION = f"{_VIEW_CTES} FROM vw_retention_cohort"
FUNNEL_CONVERSION = f"{_VIEW_CTES} FROM vw_funnel_conversion"
UNLOCK_SUMMARY = f"{_VIEW_CTES} FROM vw_toy_unlock_summary"
RETENTION_BY_ONBOARDING = f"{_VIEW_CTES} FROM vw_retention_by_ftue"
PLATFORM_COMPARISON = f"{_VIEW_CTES} FROM vw_platform_comparison"
ACTIVITY_HEATMAP = f"{_VIEW_CTES} FROM vw_hourly_sessions_heatmap"
USER_FEATURES = f"{_VIEW_CTES} FROM vw_user_features"

ONBOARDING_STEP_DROPOFF = f"""{_VIEW_CTES}
SELECT ftue_steps, count(start_time) AS started_users,
       count(*) FILTER (finish_time >= start_time) AS finished_users,
       100 * (started_users - finished_users) / nullif(started_users, 0) AS dropoff_pct,
       median((epoch_us(finish_time) - epoch_us(start_time)) / 1e6)
           FILTER (finish_time >= start_time) AS median_seconds
FROM vw_ftue_progress GROUP BY ftue_steps"""

ORDERED_FUNNEL = f"""{_VIEW_CTES}
SELECT platform, stage_number, stage, count(usr_id) AS users
FROM (SELECT DISTINCT platform, unnest([1, 2, 3, 4, 5]) AS stage_number FROM users)
JOIN funnel_stages USING (stage_number)
LEFT JOIN (
    WITH RECURSIVE reached AS (
        SELECT usr_id, platform, 1 AS stage_number, install_date::TIMESTAMP AS since FROM users
        UNION ALL
        SELECT r.usr_id, r.platform, e.stage_number, min(e.event_time)
        FROM reached r JOIN funnel_events e
          ON e.usr_id = r.usr_id AND e.stage_number = r.stage_number + 1 AND e.event_time >= r.since
        GROUP BY ALL
    ) FROM reached
) USING (platform, stage_number)
GROUP BY ALL"""
