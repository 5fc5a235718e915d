"""Reference DuckDB SQL for the loyalty queries, run over the raw tables.

These statements favour readability over speed; the tests compare the Spark results against them.
"""

# Shared CTEs that enrich every sale with product and membership details.
WITH_SALES = """
WITH members AS (
    SELECT account_id AS customer_id, min(signup_date) AS join_date, true AS enrolled
    FROM signups WHERE account_kind = 'member' AND account_id IS NOT NULL GROUP BY account_id
), sales AS (
    SELECT customer_id, order_time::DATE AS order_date, product_name, price, enrolled,
           order_date - join_date AS tenure, if(tenure >= 0, 'Y', 'N') AS member,
           price::BIGINT * if(product_id = 1, 20, 10) AS plain_points,
           if(tenure BETWEEN 0 AND 6, price::BIGINT * 20, plain_points) AS points
    FROM customer_orders LEFT JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
)"""

LOYALTY_REPORT_JOB = f"""{WITH_SALES}
SELECT customer_id, sum(price)::BIGINT AS total_spent, count(DISTINCT order_date) AS countdays,
       sum(plain_points)::BIGINT AS total_point
FROM sales GROUP BY ALL"""

CUSTOMER_SPEND = f"SELECT customer_id, total_spent FROM ({LOYALTY_REPORT_JOB})"
VISIT_DAYS = f"SELECT customer_id, countdays FROM ({LOYALTY_REPORT_JOB})"
LOYALTY_POINTS = f"""
SELECT customer_id, total_point FROM ({LOYALTY_REPORT_JOB}) WHERE total_point IS NOT NULL"""

ENRICH_SALES = f"""{WITH_SALES}
SELECT customer_id, order_date, product_name, price, member FROM sales"""

FIRST_PURCHASES = f"""{WITH_SALES}
SELECT DISTINCT customer_id, product_name FROM sales
QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)"""

TOP_PRODUCT = f"""{WITH_SALES}
SELECT product_name AS most_purchased_item, count(order_date) AS purchased_time
FROM sales GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1"""

FAVOURITE_PRODUCTS = f"""{WITH_SALES}
FROM (SELECT customer_id, product_name, count(price) AS number_order FROM sales GROUP BY ALL)
QUALIFY number_order = max(number_order) OVER (PARTITION BY customer_id)"""

REPEAT_PURCHASE_COHORTS = f"""{WITH_SALES}, cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY first_month) AS size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS first_month
          FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL)
)
SELECT first_month, date_diff('month', first_month, order_date)::INT AS months_since_first,
       count(DISTINCT customer_id) AS customers, 100 * customers / min(size) AS share_pct
FROM sales JOIN cohorts USING (customer_id) WHERE order_date IS NOT NULL GROUP BY 1, 2"""

FIRST_PURCHASE_AFTER_JOINING = f"""{WITH_SALES}
SELECT customer_id, product_name FROM sales WHERE price IS NOT NULL AND tenure >= 0
QUALIFY tenure = min(tenure) OVER (PARTITION BY customer_id)"""

PURCHASE_BEFORE_JOINING = f"""{WITH_SALES}
SELECT customer_id, product_name FROM sales WHERE price IS NOT NULL AND tenure < 0
QUALIFY tenure = max(tenure) OVER (PARTITION BY customer_id)"""

PRE_MEMBERSHIP_TOTALS = f"""{WITH_SALES}
SELECT customer_id, count(*) AS total_item, sum(price)::BIGINT AS total_amount_spent
FROM sales WHERE price IS NOT NULL AND tenure < 0 GROUP BY ALL"""

PROMO_POINTS = f"""{WITH_SALES}
SELECT customer_id, sum(points)::BIGINT AS total_points
FROM sales WHERE enrolled AND price IS NOT NULL AND order_date <= '2021-01-31' GROUP BY ALL"""

MEMBER_PURCHASE_RANKING = f"""{WITH_SALES}
SELECT customer_id, order_date, product_name, price, member,
       if(tenure >= 0, 1 + count(*) FILTER (tenure >= 0) OVER earlier_days, NULL) AS ranking
FROM sales WHERE price IS NOT NULL
WINDOW earlier_days AS (
    PARTITION BY customer_id ORDER BY tenure RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

MEMBERSHIP_SPEND_CHANGE = f"""{WITH_SALES}
SELECT date_trunc('month', join_date)::DATE AS join_month, count(DISTINCT customer_id) AS members,
       coalesce(sum(price) FILTER (tenure BETWEEN -30 AND -1), 0)::BIGINT AS spend_before,
       coalesce(sum(price) FILTER (tenure BETWEEN 0 AND 29), 0)::BIGINT AS spend_after,
       count(DISTINCT (customer_id, tenure)) FILTER (tenure BETWEEN -30 AND -1) AS visits_before,
       count(DISTINCT (customer_id, tenure)) FILTER (tenure BETWEEN 0 AND 29) AS visits_after
FROM members LEFT JOIN sales USING (customer_id) WHERE join_date IS NOT NULL GROUP BY ALL"""
