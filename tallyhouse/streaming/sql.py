"""Reference DuckDB queries that compute each streaming job's final output from the raw tables.

The queries are independent of batching and arrival order. Tests compare job output against them.
"""

from tallyhouse.functions.sql import normalize_label, parse_timestamp
from tallyhouse.plans.delivery.sql import WITH_ITEMS
from tallyhouse.plans.loyalty.sql import WITH_SALES
from tallyhouse.plans.telemetry.sql import CLEAN_LAUNCHES

_LAUNCHES = f"(SELECT *, {parse_timestamp('client_time')} AS sent FROM launch_resume)"

STREAM_SESSION_UPSERT = f"""
SELECT usr_id, session_id, client_time AS event_time, time_spent, time_between_sessions
FROM ({CLEAN_LAUNCHES}) WHERE session_id IS NOT NULL"""

STREAM_QUALITY_MONITOR = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS total_rows,
       count(*) - count(usr_id) AS missing_usr, count(*) - count(sent) AS bad_timestamps,
       count(*) FILTER (time_spent < 0) AS negative_time_spent,
       count(*) FILTER (sent + INTERVAL 24 HOURS < received_at) AS late_rows
FROM {_LAUNCHES} GROUP BY ALL"""

STREAM_HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', sent) AS hour_start, count(DISTINCT usr_id) AS active_users,
       count(DISTINCT (usr_id, session_id)) AS active_sessions
FROM {_LAUNCHES}
WHERE usr_id IS NOT NULL AND session_id IS NOT NULL AND coalesce(time_spent, 0) >= 0
  AND received_at BETWEEN sent - INTERVAL 1 HOUR AND sent + INTERVAL 24 HOURS
GROUP BY ALL"""

STREAM_ONBOARDING_STATE = f"""
SELECT usr_id, min(sent) FILTER (stage = 'start') AS first_start,
       max(sent) FILTER (stage = 'finish') AS last_finish,
       max(action_order) FILTER (stage = 'finish') AS furthest_order,
       count(DISTINCT ftue_steps) FILTER (stage = 'finish') AS steps_finished
FROM (SELECT *, {parse_timestamp("client_time")} AS sent, {normalize_label("ftue_stage")} AS stage FROM ftue)
WHERE usr_id IS NOT NULL AND ftue_steps IS NOT NULL AND sent IS NOT NULL
  AND action_order BETWEEN 0 AND 255 AND coalesce(time_spent, 0) >= 0
GROUP BY ALL"""

STREAM_ORDER_PICKUPS = f"""{WITH_ITEMS}
SELECT order_id, customer_id, product_id, runner_id, order_time, pickup_time,
       (epoch_us(pickup_time) - epoch_us(order_time)) // 1000000 AS wait_seconds
FROM items WHERE pickup_time BETWEEN order_time AND order_time + INTERVAL 3 HOURS"""

STREAM_LOYALTY_POINTS = f"""{WITH_SALES}
SELECT customer_id, count(*) AS sale_count, sum(points)::BIGINT AS points
FROM sales WHERE customer_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""
