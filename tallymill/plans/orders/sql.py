"""DuckDB reference SQL for the order reports. Each constant is named after the query it verifies."""

from tallymill.functions.sql import exact_decimal_sql, spelling_variants_sql, time_sql


def typed_orders_sql(table: str) -> str:
    """Build a subquery over `table` with parsed timestamps, lead times and an `exact` decimal amount."""
    return f"""(
        SELECT *, order_ts::DATE AS order_date, {exact_decimal_sql("amount")} AS exact,
               (ship_ts::DATE - order_ts::DATE)::INT AS days_to_ship,
               (delivered_ts::DATE - order_ts::DATE)::INT AS days_to_deliver
        FROM (SELECT * REPLACE ({time_sql("order_ts")} AS order_ts,
                                {time_sql("ship_ts")} AS ship_ts,
                                {time_sql("delivered_ts")} AS delivered_ts)
              FROM {table}))"""


_ORDERS = typed_orders_sql("raw_orders")
_DATED = f"(SELECT * FROM {_ORDERS} WHERE order_ts IS NOT NULL)"
_NEXT_SUNDAY = "order_date + (7 - dayofweek(order_date))::INT"

ORDERS_TIME_DIMENSIONS = f"""
SELECT order_id, customer_id, rep_name, department, product, amount,
       order_ts, ship_ts, delivered_ts, order_date,
       year(order_ts)::INT AS order_year, month(order_ts)::INT AS order_month,
       weekofyear(order_ts)::INT AS order_week, (dayofweek(order_ts) + 1)::INT AS order_dow,
       day(order_ts)::INT AS order_dom, hour(order_ts)::INT AS order_hour,
       strftime(order_ts, '%b-%d-%Y') AS order_date_fmt
FROM {_ORDERS}
"""

ORDERS_SLA = f"""
SELECT order_id, order_date, days_to_ship, days_to_deliver,
       days_to_ship > 2 AS ship_sla_breach, days_to_deliver > 7 AS delivery_sla_breach,
       order_date + 7 AS expected_delivery,
       round((2025 - year(order_date)) * 12 + 1 - month(order_date)
             + if(order_date = last_day(order_date), 0, (31 - day(order_date)) / 31), 2)::DOUBLE
           AS months_since_order,
       {_NEXT_SUNDAY} AS next_sunday
FROM {_ORDERS}
"""

ORDERS_SLA_BREACHES = f"""
SELECT order_id, rep_name, product, days_to_ship, days_to_deliver,
       days_to_ship > 2 AS ship_sla_breach, days_to_deliver > 7 AS delivery_sla_breach,
       order_date + 7 AS expected_delivery
FROM {_ORDERS}
WHERE days_to_ship > 2 OR days_to_deliver > 7
"""

DEPARTMENT_SLA_SCORECARD = f"""
SELECT department, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_rows,
       count(ship_ts) AS shipped, count(delivered_ts) AS delivered,
       count(*) FILTER (days_to_ship > 2) AS ship_breaches,
       count(*) FILTER (days_to_deliver > 7) AS delivery_breaches,
       avg(days_to_deliver) AS avg_days_to_deliver,
       count(*) FILTER (days_to_deliver <= 7) / nullif(count(delivered_ts), 0) AS on_time_rate
FROM {_DATED}
GROUP BY 1, 2
"""

OPEN_ORDERS_OVERDUE = f"""
SELECT order_id, first_date AS order_date, first_date + 7 AS expected_delivery,
       (DATE '2025-01-01' - (first_date + 7))::INT AS days_overdue, shipped
FROM (SELECT order_id, min(order_date) AS first_date, count(ship_ts) > 0 AS shipped
      FROM {_ORDERS} WHERE order_id IS NOT NULL
      GROUP BY 1 HAVING count(delivered_ts) = 0)
WHERE first_date + 7 < DATE '2025-01-01'
"""

DEPARTMENT_KPIS = f"""
SELECT department, count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product) AS unique_products,
       round(sum(exact), 2)::DOUBLE AS total_revenue,
       round(avg(exact)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value,
       round(avg(exact)::DECIMAL(28, 8), 2)::DOUBLE AS mean_order_value,
       max(amount) AS max_order_value, min(amount) AS min_order_value,
       round(round(stddev_samp(amount), 8) + 1e-9, 2) AS stddev_order_value,
       round(round(var_samp(amount), 8) + 1e-9, 2) AS variance_order_value,
       CASE WHEN min(amount) < max(amount)
            THEN round(avg(centred ^ 3) / avg(centred ^ 2) ^ 1.5, 4) + 0.0 END AS skewness_amount,
       sum(DISTINCT exact)::DOUBLE AS revenue_distinct_amounts
FROM (SELECT *, amount - avg(amount) OVER (PARTITION BY department) AS centred FROM {_ORDERS})
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST
"""

DEPARTMENT_PRODUCT_CATALOGUE = """
SELECT department,
       coalesce(list_sort(list(DISTINCT product) FILTER (product IS NOT NULL)), [])
           AS product_catalogue
FROM raw_orders
GROUP BY 1
"""

DEPARTMENT_DAILY_PRODUCT_LISTS = f"""
SELECT department, order_date,
       coalesce(list_sort(list(product) FILTER (product IS NOT NULL)), []) AS all_orders_products
FROM {_ORDERS}
GROUP BY 1, 2
"""

DEPARTMENT_DAILY_PRODUCT_COUNTS = f"""
SELECT department, order_date, product, count(*) AS order_rows
FROM {_ORDERS}
WHERE product IS NOT NULL
GROUP BY 1, 2, 3
"""

DEPARTMENT_FIRST_LAST_PRODUCT = f"""
SELECT department,
       arg_min(product, place) AS first_product_seen, min(order_ts) AS first_order_ts,
       arg_max(product, place) AS last_product_seen, max(order_ts) AS last_order_ts
FROM (SELECT *, row_number() OVER (ORDER BY order_ts, order_id NULLS FIRST, product) AS place
      FROM {_DATED} WHERE product IS NOT NULL)
GROUP BY 1
"""

REP_RANKING = f"""
SELECT *, (row_number() OVER in_order)::INT AS row_number,
       (rank() OVER with_ties)::INT AS rank, (dense_rank() OVER with_ties)::INT AS dense_rank,
       lag(rep_revenue) OVER in_order AS prev_rep_rev, lead(rep_revenue) OVER in_order AS next_rep_rev,
       rep_revenue - max(rep_revenue) OVER (PARTITION BY department) AS rev_gap_to_leader
FROM (SELECT department, rep_name, round(sum(exact), 2)::DOUBLE AS rep_revenue,
             count(order_id) AS rep_orders
      FROM {_ORDERS} GROUP BY 1, 2)
WINDOW with_ties AS (PARTITION BY department ORDER BY rep_revenue DESC NULLS LAST),
       in_order AS (PARTITION BY department ORDER BY rep_revenue DESC NULLS LAST, rep_name NULLS LAST)
ORDER BY department NULLS FIRST, row_number
"""

PRODUCT_RANKING = f"""
SELECT *, (rank() OVER with_ties)::INT AS rank, (dense_rank() OVER with_ties)::INT AS dense_rank,
       product_revenue - max(product_revenue) OVER (PARTITION BY department) AS rev_gap_to_leader
FROM (SELECT department, product, round(sum(exact), 2)::DOUBLE AS product_revenue,
             count(order_id) AS product_orders
      FROM {_ORDERS} GROUP BY 1, 2)
WINDOW with_ties AS (PARTITION BY department ORDER BY product_revenue DESC NULLS LAST)
"""

MONTHLY_TOP_REPS = f"""
WITH ranked AS (
    SELECT *, (dense_rank() OVER (PARTITION BY department, month_start ORDER BY rep_revenue DESC))::INT
                  AS rep_rank
    FROM (SELECT department, date_trunc('month', order_date)::DATE AS month_start, rep_name,
                 round(sum(exact), 2)::DOUBLE AS rep_revenue
          FROM {_DATED} WHERE rep_name IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3))
SELECT this.*, earlier.rep_rank AS prev_month_rank
FROM ranked this
LEFT JOIN ranked earlier
       ON earlier.department IS NOT DISTINCT FROM this.department AND earlier.rep_name = this.rep_name
      AND earlier.month_start = (this.month_start - INTERVAL 1 MONTH)::DATE
WHERE this.rep_rank <= 3
"""

ORDER_HOUR_PROFILE = f"""
SELECT (dayofweek(order_ts) + 1)::INT AS order_dow, hour(order_ts)::INT AS order_hour,
       count(*) AS order_rows, count(DISTINCT customer_id) AS unique_customers,
       round(sum(exact), 2)::DOUBLE AS revenue,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS busy_rank
FROM {_DATED}
GROUP BY 1, 2
"""

ORDERS_TOP_AMOUNTS = """
SELECT (row_number() OVER (ORDER BY amount DESC, order_id NULLS LAST, customer_id NULLS LAST,
                                    product NULLS LAST))::INT AS place,
       order_id, customer_id, product, amount
FROM raw_orders
WHERE amount IS NOT NULL
QUALIFY place <= 20
"""

DAILY_REVENUE_TREND = f"""
SELECT order_date, revenue::DOUBLE AS daily_revenue,
       (sum(revenue) OVER by_date)::DOUBLE AS running_total,
       (lag(revenue) OVER by_date)::DOUBLE AS prev_day_revenue,
       (revenue - lag(revenue) OVER by_date)::DOUBLE AS wow_change
FROM (SELECT order_date, round(sum(exact), 2) AS revenue FROM {_DATED} GROUP BY 1)
WINDOW by_date AS (ORDER BY order_date)
"""

WEEKLY_REVENUE_CHANGE = f"""
WITH weeks AS (
    SELECT department, {_NEXT_SUNDAY} AS next_sunday, round(sum(exact), 2) AS revenue
    FROM {_DATED} WHERE amount IS NOT NULL GROUP BY 1, 2)
SELECT this.department, this.next_sunday, this.revenue::DOUBLE AS weekly_revenue,
       (sum(this.revenue) OVER (PARTITION BY this.department ORDER BY this.next_sunday))::DOUBLE
           AS running_total,
       earlier.revenue::DOUBLE AS prev_week_revenue,
       (this.revenue - earlier.revenue)::DOUBLE AS weekly_change
FROM weeks this
LEFT JOIN weeks earlier ON earlier.department IS NOT DISTINCT FROM this.department
                       AND earlier.next_sunday = this.next_sunday - 7
"""

CUSTOMER_RUNNING_SPEND = f"""
SELECT customer_id, order_ts, row_number() OVER by_time AS visit_no, round(total, 2)::DOUBLE AS spend,
       round(sum(total) OVER by_time, 2)::DOUBLE AS running_spend,
       (order_ts::DATE - (lag(order_ts) OVER by_time)::DATE)::INT AS days_since_previous
FROM (SELECT customer_id, order_ts, coalesce(sum(exact), 0) AS total
      FROM {_DATED} WHERE customer_id IS NOT NULL GROUP BY 1, 2)
WINDOW by_time AS (PARTITION BY customer_id ORDER BY order_ts)
"""

CUSTOMER_COHORTS = f"""
WITH used AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {_DATED} WHERE customer_id IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM used GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, round(sum(exact), 2)::DOUBLE AS revenue
FROM used JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 4
"""

ORDER_REPEATS_CHECK = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT whole_row) AS versions,
       round(sum(exact), 2)::DOUBLE AS amount_total,
       round(sum(DISTINCT exact), 2)::DOUBLE AS distinct_amount_total,
       round(sum(exact) - sum(DISTINCT exact), 2)::DOUBLE AS repeated_revenue
FROM (SELECT order_id, raw_orders AS whole_row, {exact_decimal_sql("amount")} AS exact FROM raw_orders)
WHERE order_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

RUN_AUDIT_ROW = """
SELECT DATE '2025-01-31' AS run_date, TIMESTAMP '2025-01-31 06:30:45' AS run_ts,
       '2025-01-31 06:30:45' AS run_ts_fmt, 6 AS dow, 31 AS dom, 31 AS doy,
       6 AS run_hour, 30 AS run_minute, 45 AS run_second, count(*) AS input_rows
FROM raw_orders
"""

DAILY_ORDER_BACKLOG = f"""
WITH folded AS (
    SELECT department, order_date, (min(ship_ts) OVER own)::DATE - order_date AS to_ship,
           (min(delivered_ts) OVER own)::DATE - order_date AS to_deliver
    FROM {_ORDERS} WHERE order_id IS NOT NULL
    WINDOW own AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (own ORDER BY order_ts NULLS LAST, department NULLS FIRST) = 1),
journeys AS (
    SELECT department, order_date AS placed,
           order_date + list_min([if(to_ship < 0, 0, to_ship),
                                  if(to_deliver < 0, 0, to_deliver)])::INT AS dispatched,
           order_date + if(to_deliver < 0, 0, to_deliver)::INT AS delivered
    FROM folded WHERE order_date IS NOT NULL),
days AS (SELECT DISTINCT department, unnest([placed, dispatched, delivered]) AS day FROM journeys)
SELECT days.department, day, count(*) FILTER (j.placed = day) AS placed,
       count(*) FILTER (j.dispatched = day) AS dispatched,
       count(*) FILTER (j.delivered = day) AS delivered,
       count(*) FILTER (j.placed <= day AND coalesce(j.dispatched > day, true)) AS awaiting_dispatch,
       count(*) FILTER (j.dispatched <= day AND coalesce(j.delivered > day, true)) AS in_transit
FROM days JOIN journeys j ON days.department IS NOT DISTINCT FROM j.department
WHERE day IS NOT NULL
GROUP BY 1, 2
"""

DELIVERY_DAYS_DISTRIBUTION = f"""
SELECT department, days_to_deliver, count(*) AS delivered, max(share) AS share_by_then
FROM (SELECT *, cume_dist() OVER (PARTITION BY department ORDER BY days_to_deliver) AS share
      FROM {_ORDERS} WHERE days_to_deliver IS NOT NULL)
GROUP BY 1, 2
"""

ORDER_AMOUNT_QUARTILES = """
SELECT department, count(*) AS amounts, quantile_disc(amount, 0.25) AS lower_quartile,
       quantile_disc(amount, 0.5) AS median_amount, quantile_disc(amount, 0.75) AS upper_quartile
FROM raw_orders
WHERE amount IS NOT NULL
GROUP BY 1
"""

PRODUCT_REVENUE_CLASSES = f"""
SELECT department, product, revenue::DOUBLE AS product_revenue,
       so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN (so_far - revenue)::DOUBLE / total < 0.8 THEN 'A'
            WHEN (so_far - revenue)::DOUBLE / total < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT *, (sum(revenue) OVER (PARTITION BY department))::DOUBLE AS total,
             sum(revenue) OVER (PARTITION BY department ORDER BY revenue DESC, product NULLS LAST)
                 AS so_far
      FROM (SELECT department, product, round(sum(exact), 2) AS revenue FROM {_ORDERS} GROUP BY 1, 2)
      WHERE revenue > 0)
"""

REVENUE_SUBTOTALS = " UNION ALL ".join(
    f"""SELECT {department} AS department, {year}::INT AS order_year, {month}::INT AS order_month,
               '{level}' AS level, count(*) AS order_rows, round(sum(exact), 2)::DOUBLE AS revenue
        FROM {_DATED} GROUP BY 1, 2, 3"""
    for level, department, year, month in [
        ("month", "department", "year(order_date)", "month(order_date)"),
        ("year", "department", "year(order_date)", "NULL"),
        ("department", "department", "NULL", "NULL"),
        ("all", "NULL", "NULL", "NULL"),
    ]
)

CUSTOMER_MONTHLY_MOVEMENT = f"""
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month_start
    FROM {_DATED} WHERE customer_id IS NOT NULL),
carried AS (SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM active),
kinds AS (
    SELECT month_start, month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_new,
           carried.customer_id IS NOT NULL AS is_retained
    FROM active LEFT JOIN carried USING (customer_id, month_start)),
lapsed AS (FROM carried EXCEPT FROM active),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM active)
SELECT month_start, count(is_new) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_retained) AS retained_customers,
       count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_customers,
       (SELECT count(*) FROM lapsed WHERE lapsed.month_start = months.month_start) AS lapsed_customers
FROM months LEFT JOIN kinds USING (month_start)
GROUP BY 1
"""

ORDER_VERSION_HISTORY = f"""
SELECT order_id, update_id,
       CASE WHEN delivered_ts IS NOT NULL THEN 'delivered'
            WHEN ship_ts IS NOT NULL THEN 'shipped' ELSE 'placed' END AS status,
       amount, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS valid_to
FROM {typed_orders_sql("(SELECT DISTINCT * FROM order_updates)")}
"""

_LATEST_FIRST = (
    "row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC)"
)

ORDERS_AS_KNOWN = f"""
WITH known AS (FROM order_updates WHERE batch_date <= DATE '2025-01-15' QUALIFY {_LATEST_FIRST} = 1)
SELECT * FROM raw_orders ANTI JOIN known USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, batch_date) FROM known
"""


def _order_states_sql(table: str) -> str:
    return f"""(
        SELECT order_id, sum(exact) AS total,
               CASE WHEN count(delivered_ts) > 0 THEN 'delivered'
                    WHEN count(ship_ts) > 0 THEN 'shipped' ELSE 'placed' END AS status
        FROM {typed_orders_sql(table)} GROUP BY 1)"""


ORDER_STATUS_TRANSITIONS = f"""
SELECT status_before, status_after, orders, was::DOUBLE AS revenue_before, now::DOUBLE AS revenue_after,
       (now - was)::DOUBLE AS revenue_change
FROM (SELECT coalesce(earlier.status, 'absent') AS status_before, later.status AS status_after,
             count(*) AS orders, round(coalesce(sum(earlier.total), 0), 2) AS was,
             round(coalesce(sum(later.total), 0), 2) AS now
      FROM {_order_states_sql(f"(FROM order_updates QUALIFY {_LATEST_FIRST} = 1)")} later
           LEFT JOIN {_order_states_sql("raw_orders")} earlier USING (order_id)
      GROUP BY 1, 2)
"""

_PLACED, _SHIPPED, _DELIVERED = map(time_sql, ["order_ts", "ship_ts", "delivered_ts"])

ORDERS_FAULT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{fault}' AS fault, count(*) FILTER ({condition}) AS faulty_rows, count(*) AS total_rows,
               faulty_rows / nullif(total_rows, 0) AS faulty_share
        FROM raw_orders"""
    for fault, condition in {
        "missing_order_id": "order_id IS NULL",
        "missing_amount": "amount IS NULL",
        "missing_order_ts": "nullif(order_ts, '') IS NULL",
        "missing_customer_id": "nullif(customer_id, '') IS NULL",
        "missing_rep_name": "nullif(rep_name, '') IS NULL",
        "missing_department": "nullif(department, '') IS NULL",
        "missing_product": "nullif(product, '') IS NULL",
        "unreadable_order_ts": f"order_ts <> '' AND {_PLACED} IS NULL",
        "unreadable_ship_ts": f"ship_ts <> '' AND {_SHIPPED} IS NULL",
        "unreadable_delivered_ts": f"delivered_ts <> '' AND {_DELIVERED} IS NULL",
        "amount_not_positive": "amount <= 0",
        "shipped_before_ordered": f"{_SHIPPED} < {_PLACED}",
        "delivered_before_shipped": f"{_DELIVERED} < {_SHIPPED}",
        "delivered_without_shipping": f"{_DELIVERED} IS NOT NULL AND nullif(ship_ts, '') IS NULL",
    }.items()
)

ORDERS_SPELLING_VARIANTS = spelling_variants_sql(
    "raw_orders", "customer_id", "rep_name", "department", "product"
)
