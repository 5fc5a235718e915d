"""Reference implementations of the delivery queries in DuckDB SQL over the raw tables.

These statements favour readability over speed; the tests compare the Spark results against them.
"""

from tallyhouse.functions.sql import parse_id_list, parse_timestamp, null_if_missing

# Shared CTEs: cleaned lines and runs, one row per delivered item, and the exploded recipes.
WITH_ITEMS = rf"""
WITH bare_lines AS (
    SELECT * REPLACE ({null_if_missing("exclusions")} AS exclusions, {null_if_missing("extras")} AS extras)
    FROM customer_orders
), lines AS (
    SELECT row_number() OVER (
               ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
                        exclusions NULLS FIRST, extras NULLS FIRST, order_time NULLS FIRST
           ) AS record_id, *, {parse_id_list("exclusions")} AS removed, {parse_id_list("extras")} AS added
    FROM bare_lines
), runs AS (
    SELECT * REPLACE (
        {parse_timestamp("pickup_time")} AS pickup_time,
        TRY_CAST(regexp_extract(distance, '^ *(\d{{1,9}}(\.\d+)?) *([kK][mM])? *$', 1) AS DOUBLE)
            AS distance,
        TRY_CAST(regexp_extract(lower(duration), '^ *(\d{{1,9}}) *(mins|minutes?)? *$', 1) AS INT)
            AS duration,
        {null_if_missing("cancellation")} AS cancellation)
    FROM runner_orders
), delivered AS (
    FROM runs WHERE cancellation IS NULL
), items AS (
    SELECT *, (epoch(date_trunc('minute', pickup_time)) - epoch(date_trunc('minute', order_time)))
           / 60 AS wait
    FROM lines JOIN delivered USING (order_id)
), batches AS (
    SELECT order_id, order_time, pickup_time, wait, count(*) AS size FROM items GROUP BY ALL
), options AS (
    SELECT record_id, order_id, product_id, option_kind, unnest(ids) AS topping_id,
           generate_subscripts(ids, 1) AS place
    FROM (SELECT *, 'extra' AS option_kind, added AS ids FROM lines
          UNION ALL SELECT *, 'exclusion', removed FROM lines)
), bridge AS (
    SELECT product_id, topping_id, topping_name
    FROM (SELECT product_id, unnest({parse_id_list("toppings")}) AS topping_id FROM menu)
    JOIN pizza_toppings USING (topping_id)
)"""

_SPEED = "round(avg(distance / nullif(duration, 0) * 60), 2) AS avg_speed"

CLEAN_ORDER_LINES = f"{WITH_ITEMS} SELECT * EXCLUDE (removed, added) FROM lines"
CLEAN_DELIVERIES = f"{WITH_ITEMS} SELECT * EXCLUDE (rating) FROM runs"
LOAD_RATINGS = """
SELECT DISTINCT order_id, rating FROM runner_orders
WHERE order_id IS NOT NULL AND rating BETWEEN 1 AND 5"""

ITEMS_ORDERED = "SELECT count(order_id) AS total_pizza_ordered FROM customer_orders"
UNIQUE_ORDERS = "SELECT count(DISTINCT order_id) AS unique_orders FROM customer_orders"

FULLY_CUSTOMISED_COUNT = f"""{WITH_ITEMS}
SELECT count(exclusions || extras) AS both_exclusions_extras FROM items"""

DELIVERY_TIME_SPREAD = f"""{WITH_ITEMS}
SELECT max(duration) AS longest, min(duration) AS shortest,
       longest - shortest AS dif_longest_shortest
FROM delivered"""

BASE_REVENUE = f"""{WITH_ITEMS}
SELECT sum(price)::BIGINT AS total_revenue FROM items JOIN menu USING (product_id)"""

DELIVERY_ANALYTICS_JOB = f"""
FROM ({ITEMS_ORDERED}) POSITIONAL JOIN ({UNIQUE_ORDERS}) POSITIONAL JOIN ({FULLY_CUSTOMISED_COUNT})
POSITIONAL JOIN ({DELIVERY_TIME_SPREAD}) POSITIONAL JOIN ({BASE_REVENUE})"""

DELIVERED_BY_PRODUCT = f"""{WITH_ITEMS}
SELECT product_id, count(product_id) AS amount_of_delivered_pizza
FROM delivered LEFT JOIN lines USING (order_id) GROUP BY ALL"""

CUSTOMER_PRODUCT_MIX = """
SELECT customer_id, product_name, count(*) AS amount_pizza
FROM customer_orders JOIN menu USING (product_id) GROUP BY ALL"""

LARGEST_DELIVERED_ORDER = f"""{WITH_ITEMS}
SELECT order_id, count(*) AS number_order FROM items GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1"""

ORDER_DISPATCH_AUDIT = f"""{WITH_ITEMS}
SELECT order_id,
       CASE WHEN attempts IS NULL THEN 'no_run' WHEN ordered IS NULL THEN 'no_lines'
            WHEN arrivals >= 2 THEN 'delivered_twice' END AS problem,
       coalesce(ordered, 0) AS line_count, coalesce(attempts, 0) AS run_count,
       coalesce(arrivals, 0) AS delivered_runs
FROM (SELECT order_id, count(*) AS ordered FROM lines GROUP BY ALL)
FULL JOIN (SELECT order_id, count(*) AS attempts, count(*) - count(cancellation) AS arrivals
           FROM runs GROUP BY ALL) USING (order_id)
WHERE order_id IS NOT NULL AND problem IS NOT NULL"""

CUSTOMISATION_COUNTS = f"""{WITH_ITEMS}
SELECT customer_id,
       CASE WHEN coalesce(exclusions, extras) IS NOT NULL THEN 'CHANGE'
            WHEN record_id IS NOT NULL THEN 'NOT CHANGE' END AS status,
       count(record_id) AS item_count
FROM delivered LEFT JOIN lines USING (order_id) GROUP BY ALL"""

VOLUME_BY_HOUR = """
SELECT hour(order_time)::INT AS hour_of_day, count(order_id) AS pizza_count
FROM customer_orders GROUP BY ALL"""

VOLUME_BY_WEEKDAY = """
SELECT dayname(order_time) AS weekday, count(order_id) AS pizza_count
FROM customer_orders GROUP BY ALL"""

ORDER_VOLUME_BY_TIME = f"""
SELECT 'hour' AS grain, hour_of_day::VARCHAR AS time_slot, pizza_count FROM ({VOLUME_BY_HOUR})
UNION ALL SELECT 'weekday', * FROM ({VOLUME_BY_WEEKDAY})"""

SIGNUPS_BY_WEEK = """
SELECT (1 + (date_trunc('week', signup_date)::DATE
             - date_trunc('week', date_trunc('year', signup_date))::DATE) // 7)::INT AS week,
       count(account_id) AS runner_count
FROM signups WHERE account_kind = 'runner' GROUP BY ALL"""

DELIVERIES_PER_COURIER = f"""{WITH_ITEMS}
SELECT runner_id, count(runner_id) AS successful_orders FROM delivered GROUP BY ALL"""

COURIER_SUCCESS_RATE = f"""{WITH_ITEMS}
SELECT runner_id, count(runner_id) FILTER (cancellation IS NULL) AS successful_orders,
       (100 * (count(*) - count(cancellation)) // count(*))::INT AS success_perc
FROM runs GROUP BY runner_id"""

RUNNER_RATINGS = f"""{WITH_ITEMS}
SELECT runner_id, count(*) AS delivered_runs, count(stars) AS rated_runs, avg(stars) AS avg_rating,
       100 * avg((stars < 3)::INT) AS poor_pct
FROM (SELECT *, if(rating IN (1, 2, 3, 4, 5), rating, NULL) AS stars FROM delivered)
WHERE runner_id IS NOT NULL GROUP BY ALL"""

DELIVERY_SPEED = (
    f"{WITH_ITEMS} SELECT runner_id, order_id, {_SPEED} FROM delivered GROUP BY ALL"
)

AVG_DISTANCE_PER_CUSTOMER = f"""{WITH_ITEMS}
SELECT customer_id, avg(distance) AS average_distance FROM items GROUP BY ALL"""

DELIVERY_REPORT = f"""{WITH_ITEMS}
SELECT customer_id, order_id, runner_id, if(rating BETWEEN 1 AND 5, rating, NULL) AS rating,
       order_time, pickup_time,
       (epoch_us(pickup_time) - epoch_us(order_time)) // 60000000 AS time_order_pickup,
       duration, {_SPEED}, count(product_id) AS pizza_count
FROM lines LEFT JOIN runs USING (order_id) WHERE cancellation IS NULL GROUP BY ALL"""

AVG_PICKUP_MINUTES = f"""{WITH_ITEMS}
SELECT runner_id, avg(wait) AS average_time
FROM (SELECT DISTINCT runner_id, order_id, order_time, pickup_time, wait FROM items) GROUP BY ALL"""

PREP_TIME_BY_ORDER_SIZE = f"""{WITH_ITEMS}
SELECT size AS pizza_order, avg(wait) AS avg_time_per_order, avg(wait / size) AS avg_time_per_pizza
FROM batches GROUP BY ALL"""

PREP_TIME_REGRESSION = f"""{WITH_ITEMS}
SELECT count(*) AS observations,
       if(min(size) < max(size), regr_intercept(wait, size), NULL) AS intercept,
       if(min(size) < max(size), regr_slope(wait, size), NULL) AS minutes_per_item,
       if(min(size) < max(size) AND min(wait) < max(wait), corr(wait, size), NULL) AS correlation
FROM batches WHERE wait IS NOT NULL"""

EXPLODE_RECIPES = f"{WITH_ITEMS} FROM bridge"

STANDARD_INGREDIENTS = f"""{WITH_ITEMS}
SELECT product_id, string_agg(topping_name, ',' ORDER BY topping_id) AS standard_toppings
FROM bridge GROUP BY ALL"""

OPTION_FREQUENCY = f"""{WITH_ITEMS}
SELECT option_kind, topping_id, topping_name, count(*) AS times_requested
FROM options JOIN pizza_toppings USING (topping_id) GROUP BY ALL"""

EXPLODE_LINE_OPTIONS = f"{WITH_ITEMS} SELECT * EXCLUDE (place) FROM options"

ORDER_ITEM_LABELS = f"""{WITH_ITEMS}
SELECT record_id, order_id,
       concat(product_name, ' - Exclude ' || taken_off, ' - Extra ' || put_on) AS pizza_and_topping
FROM lines JOIN menu USING (product_id) LEFT JOIN (
    SELECT record_id,
        string_agg(topping_name, ', ' ORDER BY place) FILTER (option_kind <> 'extra') AS taken_off,
        string_agg(topping_name, ', ' ORDER BY place) FILTER (option_kind = 'extra') AS put_on
    FROM options JOIN pizza_toppings USING (topping_id) GROUP BY ALL
) USING (record_id)"""

INGREDIENT_LISTS = f"""{WITH_ITEMS}
SELECT record_id, order_id,
       product_name || ':' || string_agg(label, ',' ORDER BY lower(label), label) AS ingredient_list
FROM (SELECT *, if(list_contains(added, topping_id), '2x', '') || topping_name AS label
      FROM lines JOIN menu USING (product_id) JOIN bridge USING (product_id)
      WHERE NOT list_contains(removed, topping_id))
GROUP BY record_id, order_id, product_name"""

INGREDIENT_USAGE = f"""{WITH_ITEMS}
SELECT topping_name,
       count(*) + count(*) FILTER (list_contains(added, topping_id)) AS times_used_topping
FROM items JOIN bridge USING (product_id) WHERE NOT list_contains(removed, topping_id)
GROUP BY topping_name ORDER BY 2 DESC, 1"""

OFF_RECIPE_USAGE = f"""{WITH_ITEMS}
SELECT topping_name, count(*) AS off_recipe_portions
FROM (SELECT product_id, removed, unnest(list_distinct(added)) AS topping_id FROM items)
JOIN menu USING (product_id) JOIN pizza_toppings USING (topping_id)
ANTI JOIN bridge USING (product_id, topping_id)
WHERE NOT list_contains(removed, topping_id) GROUP BY ALL"""

EXTEND_CATALOG = """
FROM menu UNION ALL
SELECT (SELECT coalesce(max(product_id) + 1, 1) FROM menu), 'Supreme', 10,
       (SELECT string_agg(topping_id, ',' ORDER BY topping_id) FROM pizza_toppings)
WHERE 'Supreme' NOT IN (SELECT product_name FROM menu)"""

REVENUE_WITH_EXTRAS = f"""{WITH_ITEMS}
SELECT sum(price + len(added))::BIGINT AS total_earn FROM items JOIN menu USING (product_id)"""

DELIVERY_PROFIT = f"""{WITH_ITEMS}
SELECT *, revenue - total_cost AS profit FROM (
    SELECT (SELECT sum(price)::BIGINT FROM items JOIN menu USING (product_id)) AS revenue,
           0.3 * sum(distance) AS total_cost
    FROM delivered WHERE order_id IN (SELECT order_id FROM lines JOIN menu USING (product_id)))"""

BASKET_RULES = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM customer_orders JOIN menu USING (product_id)
    WHERE order_id IS NOT NULL
), products AS (
    SELECT product_id, list(order_id) AS buyers,
           (SELECT count(DISTINCT order_id) FROM contents) AS n
    FROM contents GROUP BY product_id
), sets AS (
    SELECT [product_id] AS ids, buyers AS orders FROM products
    UNION ALL
    SELECT list_append(ids, product_id), list_intersect(orders, buyers) AS shared
    FROM sets JOIN products ON product_id > ids[-1] WHERE len(shared) >= greatest(5, n / 500)
)
SELECT array_to_string(rest.ids, ',') AS antecedent_ids, product_id AS consequent_id, basket_count,
       basket_count / n AS support, basket_count / len(rest.orders) AS confidence,
       confidence * n / len(buyers) AS lift
FROM (SELECT ids, len(orders) AS basket_count, unnest(ids) AS product_id FROM sets) whole
JOIN products USING (product_id)
JOIN sets rest ON rest.ids = [id FOR id IN whole.ids IF id <> whole.product_id]"""
