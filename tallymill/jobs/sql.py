"""DuckDB reference SQL for the job outputs, each named after the query that tests compare it with."""

from tallymill.functions.sql import exact_decimal_sql, time_sql
from tallymill.plans.orders.sql import typed_orders_sql
from tallymill.plans.transactions import sql as transactions

_ORDER_COLUMNS = """
    order_id, customer_id, rep_name, department, product, amount, order_ts, ship_ts, delivered_ts"""


def trim_to_null_sql(expr: str) -> str:
    """Return SQL that trims `expr` and converts an empty result to null, matching a CSV round trip."""
    return rf"nullif(regexp_replace({expr}, '^\s+|\s+$', '', 'g'), '')"


ORDER_ANALYTICS_JOB = f"""
WITH typed AS {typed_orders_sql("raw_orders")},
departments AS (SELECT round(sum(exact), 2) AS total FROM typed GROUP BY department),
reps AS (SELECT round(sum(exact), 2) AS total FROM typed GROUP BY department, rep_name),
days AS (SELECT round(sum(exact), 2) AS total FROM typed WHERE order_ts IS NOT NULL GROUP BY order_date)
SELECT report, row_count, round(total, 2)::DOUBLE AS revenue
FROM (SELECT 'orders_time_dimensions' AS report, count(*) AS row_count, sum(exact) AS total FROM typed
      UNION ALL SELECT 'orders_sla', count(*), NULL FROM typed
      UNION ALL SELECT 'orders_sla_breaches', count(*), NULL FROM typed
                WHERE days_to_ship > 2 OR days_to_deliver > 7
      UNION ALL SELECT 'department_kpis', count(*), sum(total) FROM departments
      UNION ALL SELECT 'department_product_catalogue', count(*), NULL FROM departments
      UNION ALL SELECT 'rep_ranking', count(*), sum(total) FROM reps
      UNION ALL SELECT 'daily_revenue_trend', count(*), sum(total) FROM days
      UNION ALL SELECT 'revenue_reconciliation', 1, sum({exact_decimal_sql("amount")}) FROM raw_orders
      UNION ALL SELECT 'run_audit_row', 1, NULL)
"""

ORDERS_INGEST_CLEAN = f"""
SELECT order_id, customer_id, rep_name, department, product, amount,
       placed AS order_ts, shipped AS ship_ts, delivered AS delivered_ts,
       CASE WHEN order_id IS NULL THEN 'order_id'
            WHEN placed IS NULL THEN 'order_ts'
            WHEN raw.ship_ts IS NOT NULL AND shipped IS NULL THEN 'ship_ts'
            WHEN raw.delivered_ts IS NOT NULL AND delivered IS NULL THEN 'delivered_ts'
       END AS reject_reason
FROM (SELECT *, {time_sql("order_ts")} AS placed, {time_sql("ship_ts")} AS shipped,
             {time_sql("delivered_ts")} AS delivered
      FROM raw_orders) raw
"""

ORDERS_UPSERT = f"""
SELECT {_ORDER_COLUMNS}, update_id
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT {_ORDER_COLUMNS}, NULL
FROM raw_orders ANTI JOIN order_updates USING (order_id)
"""

DAILY_TREND_REFRESH = f"""
SELECT order_date, was::DOUBLE AS revenue_before, now::DOUBLE AS daily_revenue,
       (now - was)::DOUBLE AS restated_by,
       (sum(now) OVER (ORDER BY order_date))::DOUBLE AS running_total
FROM (SELECT order_date, round(coalesce(sum(exact) FILTER (NOT is_current), 0), 2) AS was,
             round(coalesce(sum(exact) FILTER (is_current), 0), 2) AS now
      FROM (SELECT order_date, exact, false AS is_current FROM {typed_orders_sql("raw_orders")}
            UNION ALL SELECT order_date, exact, true FROM {typed_orders_sql(f"({ORDERS_UPSERT})")})
      WHERE order_date IS NOT NULL
      GROUP BY 1)
"""

ORDER_UPDATES_JOB = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count,
               round(sum({exact_decimal_sql(amount_column)}), 2)::DOUBLE AS revenue
        FROM ({subquery})"""
    for name, subquery, amount_column in [
        ("update_history", "FROM order_updates", "amount"),
        ("current_orders", ORDERS_UPSERT, "amount"),
        ("daily_trend", DAILY_TREND_REFRESH, "daily_revenue"),
    ]
)

TRANSACTIONS_JOB = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, {quantity_expr}::BIGINT AS total_quantity FROM ({subquery})"
    for name, subquery, quantity_expr in [
        ("typed", transactions.TRANSACTIONS_PARSE, "sum(quantity)"),
        ("rejected", transactions.TRANSACTIONS_REJECTS, "NULL"),
        ("high_quantity", transactions.TRANSACTIONS_HIGH_QUANTITY, "sum(quantity)"),
        ("product_names", transactions.TRANSACTIONS_PRODUCT_NAMES, "NULL"),
        ("electronics", transactions.TRANSACTIONS_ELECTRONICS, "sum(quantity)"),
        ("with_points", transactions.TRANSACTIONS_WITH_POINTS, "sum(quantity)"),
        ("price_label", transactions.TRANSACTIONS_PRICE_LABEL, "sum(quantity)"),
    ]
)

CLUBS_NESTED_LOAD = "SELECT * FROM clubs"

PEOPLE_FORMATS_JOB = """
SELECT unnest(['parquet', 'orc', 'json']) AS file_format, count(*) AS row_count,
       sum(salary)::BIGINT AS salary_total, count(*) FILTER (salary >= 4000) AS high_earners,
       count(*) FILTER (middlename = '') AS empty_middlenames,
       count(*) FILTER (middlename IS NULL) AS null_middlenames,
       coalesce(sum(length(concat(firstname, middlename, lastname))), 0)::BIGINT AS name_chars
FROM people
"""

PEOPLE_PARQUET_SQL = "SELECT * FROM people WHERE salary >= 4000"

PEOPLE_ORC_SQL = "SELECT firstname, dob FROM people WHERE salary >= 4000"

PEOPLE_DELIMITED_EXPORT = f"""
SELECT {trim_to_null_sql("id")} AS id, {trim_to_null_sql("firstname")} AS firstname,
       {trim_to_null_sql("middlename")} AS middlename, {trim_to_null_sql("lastname")} AS lastname,
       {trim_to_null_sql("dob")} AS dob, {trim_to_null_sql("gender")} AS gender, salary
FROM people
"""

PEOPLE_JSON_ROUND_TRIP = "SELECT * FROM people"

SAVE_MODES = " UNION ALL ".join(
    f"""SELECT '{mode}' AS save_mode, {mode == "error"} AS refused, count(*) AS row_count,
               sum(salary)::BIGINT AS salary_total
        FROM ({subquery})"""
    for mode, subquery in [
        ("overwrite", PEOPLE_PARQUET_SQL),
        ("append", f"FROM people UNION ALL {PEOPLE_PARQUET_SQL}"),
        ("ignore", "FROM people"),
        ("error", "FROM people"),
    ]
)
