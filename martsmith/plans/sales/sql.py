"""DuckDB reference queries for the sales jobs."""

STAGED_LINES = """
SELECT * EXCLUDE (id) REPLACE (coalesce(status, 'shipped') AS status) FROM user_order_log
QUALIFY row_number() OVER (PARTITION BY file_date, id ORDER BY line_no) = 1"""

_SIGNED_LINES = f"""
SELECT * REPLACE (CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS payment_amount)
FROM ({STAGED_LINES}) WHERE date_time IS NOT NULL"""


def _first_file_lines_sql(key: str) -> str:
    return f"""(SELECT * FROM ({STAGED_LINES}) WHERE {key} IS NOT NULL
        QUALIFY file_date = min(file_date) OVER (PARTITION BY {key}))"""


SALES_CUSTOMER_DIMENSION = f"""
SELECT customer_id, first_name, last_name, max(city_id) AS city_id, file_date AS first_file_date
FROM {_first_file_lines_sql("customer_id")} GROUP BY ALL"""

SALES_CITY_ITEM_DIMENSIONS = f"""
SELECT 'city' AS dimension, city_id AS member_id, city_name AS member_name, file_date AS first_file_date
FROM {_first_file_lines_sql("city_id")}
UNION SELECT 'item', item_id, item_name, file_date FROM {_first_file_lines_sql("item_id")}"""

SALES_CALENDAR = """
SELECT strftime(day, '%Y%m%d')::INT AS date_id, day AS date_actual, strftime(day, '%G-W%V') AS iso_week,
    date_trunc('week', day)::DATE AS week, month, isodow(day)::INT AS day_of_week
FROM (
    SELECT DISTINCT date_trunc('month', date_time)::DATE AS month, month + step::INT AS day
    FROM user_order_log, range(31) steps(step))
WHERE day <= last_day(month)"""

SALES_FACTS = f"""
SELECT line_no, strftime(date_time, '%Y%m%d')::INT AS date_id, item_id, customer_id, city_id, quantity,
    payment_amount, status
FROM ({_SIGNED_LINES})"""

CUSTOMER_RETENTION_WEEKLY = f"""
WITH sales AS (
    SELECT *, count(customer_id) OVER customer_week AS orders,
        bool_or(status = 'refunded') OVER customer_week AS refunding
    FROM (SELECT *, strftime(date_time, '%G-W%V') AS period_id FROM ({_SIGNED_LINES}))
    WINDOW customer_week AS (PARTITION BY period_id, customer_id)
)
SELECT 'weekly' AS period_name, period_id, item_id,
    count(DISTINCT customer_id) FILTER (orders = 1) AS new_customers_count,
    count(DISTINCT customer_id) FILTER (orders > 1) AS returning_customers_count,
    count(DISTINCT customer_id) FILTER (refunding) AS refunded_customer_count,
    sum(payment_amount) FILTER (orders = 1)::DECIMAL(18,2) AS new_customers_revenue,
    sum(payment_amount) FILTER (orders > 1)::DECIMAL(18,2) AS returning_customers_revenue,
    count(*) FILTER (status = 'refunded') AS customers_refunded
FROM sales GROUP BY period_id, item_id"""

CUSTOMER_COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT *, date_trunc('week', date_time)::DATE AS week, min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM ({_SIGNED_LINES}) WHERE customer_id IS NOT NULL AND status <> 'refunded'
),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(payment_amount), 0)::DECIMAL(18,2) AS revenue
FROM purchases JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_size"""


def _new_member_count_sql(key: str) -> str:
    return f"(SELECT count(DISTINCT {key}) FROM {_first_file_lines_sql(key)} WHERE file_date = files.file_date)"


SALES_LOAD_REPORT = f"""
WITH files AS (SELECT file_date, count(*) AS lines_read FROM user_order_log GROUP BY ALL),
staged AS (
    SELECT file_date, count(*) AS lines_staged, count(date_time) AS fact_rows,
        count(*) FILTER (date_time::DATE < file_date) AS late_rows
    FROM ({STAGED_LINES}) GROUP BY ALL
),
amounts AS (SELECT file_date, sum(payment_amount) AS amount FROM ({_SIGNED_LINES}) GROUP BY ALL)
SELECT file_date, lines_read, lines_staged, {_new_member_count_sql("customer_id")} AS new_customers,
    {_new_member_count_sql("item_id")} AS new_items, {_new_member_count_sql("city_id")} AS new_cities, fact_rows, late_rows,
    coalesce(amount, 0)::DECIMAL(18,2) AS net_amount
FROM files JOIN staged USING (file_date) LEFT JOIN amounts USING (file_date)"""
