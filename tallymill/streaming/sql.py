"""DuckDB reference SQL for the final streaming outputs, each named after the query it validates."""

from tallymill.plans.cases.sql import CASES_SOURCE_VIEW
from tallymill.plans.orders.sql import typed_orders_sql
from tallymill.plans.transactions.sql import TRANSACTIONS_PARSE

STREAM_DAILY_REVENUE = f"""
SELECT order_date, department, count(order_id) AS total_orders,
       round(sum(exact), 2)::DOUBLE AS daily_revenue
FROM {typed_orders_sql("raw_orders")}
WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_CASE_TOTALS = f"""
SELECT province, city, count(*) AS reports, sum(confirmed)::BIGINT AS total_confirmed,
       max(confirmed) AS max_from_one_confirmed_case
FROM ({CASES_SOURCE_VIEW})
GROUP BY 1, 2
"""

STREAM_WORD_COUNT = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
GROUP BY 1
"""

STREAM_ORDER_STATUS = f"""
SELECT order_id, update_id, changed_at,
       min(changed_at) OVER (PARTITION BY order_id) AS first_changed_at,
       CASE WHEN delivered_ts IS NOT NULL THEN 'delivered'
            WHEN ship_ts IS NOT NULL THEN 'shipped'
            ELSE 'placed' END AS status,
       amount
FROM {typed_orders_sql("order_updates")}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

# When all updates arrive in one batch, an alert reports the maximum duration among them.
# The stream emits exactly one of these candidate alerts per order and breach type.
POSSIBLE_SLA_ALERTS = f"""
WITH updates AS {typed_orders_sql("order_updates")}
SELECT order_id, 'ship' AS breach, 2 AS limit_days, days_to_ship AS days_taken
FROM updates WHERE days_to_ship > 2
UNION
SELECT order_id, 'delivery', 7, days_to_deliver
FROM updates WHERE days_to_deliver > 7
"""

STREAM_TRANSACTIONS_INGEST = f"SELECT DISTINCT * FROM ({TRANSACTIONS_PARSE})"
