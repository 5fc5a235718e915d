"""The warehouse's metric views, written in Spark SQL because a catalog stores views as text.

Each view has the same query plan as its counterpart in `metrics` or `funnels`: facts are aggregated
to one row per user, or per user and date, before the join to the user dimension.
"""

_NORMALIZED_STAGE = "lower(rtrim(ftue_stage))"

_SESSION_DAYS = """(
    SELECT usr_id, to_date(event_time) AS event_date, count(*) AS session_count,
        sum(time_spent) AS total_play_time
    FROM fact_sessions GROUP BY ALL)"""

# Spark reuses the daily session aggregate within a query only if every view applies the same filter.
_ACTIVE_DAYS = f"""(
    SELECT *, datediff(event_date, install_date) AS day_since_install
    FROM {_SESSION_DAYS} JOIN dim_users USING (usr_id)
    WHERE datediff(event_date, install_date) >= 0)"""

_RETENTION_ACTIVITY = (
    f"(SELECT * FROM {_ACTIVE_DAYS} WHERE day_since_install IN (1, 7, 14))"
)

_ONBOARDING_COMPLETION = f"""(
    SELECT usr_id, int(finished = (SELECT count(*) FROM dim_ftue_steps)) AS ftue_complete
    FROM (SELECT usr_id, count(DISTINCT ftue_steps) AS finished
        FROM fact_ftue WHERE {_NORMALIZED_STAGE} = 'finish' GROUP BY usr_id))"""

_USER_UNLOCKS = """(
    SELECT usr_id, count(*) AS toys, min(event_time) AS first_unlock,
        avg(toy_amount) AS avg_toy_amount
    FROM fact_toy_unlock GROUP BY usr_id)"""

# View definitions by name, in dependency order.
METRIC_VIEWS = {
    "vw_daily_sessions": f"""
        SELECT usr_id, day_since_install, session_count, total_play_time
        FROM {_ACTIVE_DAYS} WHERE day_since_install BETWEEN 0 AND 14""",
    "vw_sessions_week1": "SELECT * FROM vw_daily_sessions WHERE day_since_install <= 6",
    "vw_avg_session_length": """
        SELECT usr_id, day_since_install, total_play_time / session_count AS avg_session_length
        FROM vw_daily_sessions""",
    "vw_hourly_sessions_heatmap": """
        SELECT dayofweek(event_time) AS weekday, hour(event_time) AS hour_of_day,
            count(DISTINCT session_id) AS session_count
        FROM fact_sessions GROUP BY ALL""",
    "vw_retention_cohort": f"""
        SELECT *, round(double(retained_users) * 100 / total_users, 2) AS retention_pct
        FROM (SELECT install_date, day_since_install, count(*) AS retained_users
            FROM {_RETENTION_ACTIVITY} GROUP BY ALL)
        JOIN (SELECT install_date, count(*) AS total_users FROM dim_users GROUP BY ALL)
        USING (install_date)""",
    "vw_retention_by_ftue": f"""
        SELECT day_since_install, ftue_complete, count(*) AS users_active,
            count_if(day_since_install = 1) AS day1_retained,
            count_if(day_since_install = 7) AS day7_retained,
            count_if(day_since_install = 14) AS day14_retained
        FROM {_RETENTION_ACTIVITY} JOIN {_ONBOARDING_COMPLETION} USING (usr_id) GROUP BY ALL""",
    "vw_ftue_progress": f"""
        SELECT usr_id, ftue_steps,
            min(event_time) FILTER (WHERE {_NORMALIZED_STAGE} = 'start') AS start_time,
            max(event_time) FILTER (WHERE {_NORMALIZED_STAGE} = 'finish') AS finish_time
        FROM fact_ftue GROUP BY ALL""",
    "vw_funnel_conversion": f"""
        WITH visits AS (
            SELECT usr_id, 0 AS number FROM dim_users
            UNION ALL SELECT usr_id, 1 FROM fact_sessions
            UNION ALL SELECT usr_id, decode({_NORMALIZED_STAGE}, 'start', 2, 'finish', 3) FROM fact_ftue
            UNION ALL SELECT usr_id, 4 FROM fact_toy_unlock),
        reached AS (SELECT bit_or(shiftleft(1, number)) AS bits FROM visits GROUP BY usr_id),
        totals AS (
            SELECT count(*) AS installed, map(
                'Install', count(*),
                'Launch', count_if(getbit(bits, 1) = 1),
                'FTUE Start', count_if(getbit(bits, 2) = 1),
                'FTUE Finish', count_if(getbit(bits, 3) = 1),
                'Toy Unlock', count_if(getbit(bits, 4) = 1)) AS stages
            FROM reached WHERE getbit(bits, 0) = 1)
        SELECT stage, users, round(try_divide(double(users) * 100, installed), 2) AS conversion_pct
        FROM totals LATERAL VIEW explode(stages) AS stage, users""",
    "vw_toy_unlock_summary": f"""
        SELECT usr_id, coalesce(toys, 0) AS total_toys_unlocked,
            datediff(first_unlock, install_date) * 86400L + hour(first_unlock) * 3600
                + minute(first_unlock) * 60 + second(first_unlock) AS time_to_first_unlock,
            avg_toy_amount
        FROM dim_users LEFT JOIN {_USER_UNLOCKS} USING (usr_id)""",
    "vw_platform_comparison": f"""
        WITH activity AS (
            SELECT usr_id, count(*) AS days, sum(session_count) AS sessions,
                sum(total_play_time) AS play_time,
                sum(total_play_time / session_count) AS daily_means
            FROM vw_daily_sessions GROUP BY usr_id)
        SELECT platform, count(*) AS total_users, sum(sessions) AS total_sessions,
            sum(play_time) AS total_play_time, sum(daily_means) / sum(days) AS avg_session_length,
            sum(coalesce(toys, 0) * coalesce(days, 1)) DIV sum(coalesce(days, 1))
                AS avg_toys_per_user
        FROM dim_users LEFT JOIN activity USING (usr_id) LEFT JOIN {_USER_UNLOCKS} USING (usr_id)
        GROUP BY platform""",
    "vw_user_features": f"""
        SELECT usr_id, coalesce(session_count, 0) AS sessions_day1,
            coalesce(total_play_time, 0) AS time_day1,
            coalesce(ftue_complete, 0) AS ftue_completed_flag,
            int(toys IS NOT NULL) AS toy_unlocked_flag
        FROM (SELECT users.usr_id, session_count, total_play_time
            FROM dim_users AS users LEFT JOIN {_SESSION_DAYS} AS days
            ON users.usr_id = days.usr_id AND datediff(event_date, install_date) = 1)
        LEFT JOIN {_ONBOARDING_COMPLETION} USING (usr_id) LEFT JOIN {_USER_UNLOCKS} USING (usr_id)""",
}
# Views built on the per-user daily session aggregate, which they share when queried together.
SESSION_DAY_VIEWS = {
    name
    for name, query in METRIC_VIEWS.items()
    if _SESSION_DAYS in query or "vw_daily_sessions" in query
}
