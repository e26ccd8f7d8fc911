"""DuckDB reference SQL for the transaction reports, named after the queries they validate in tests."""

from tallymill.functions.sql import decimal_sql, exact_decimal_sql, integer_sql

_VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN field_count < 7 THEN 'too_few_fields'
                   WHEN transaction_id IS NULL THEN 'transaction_id'
                   WHEN customer_id IS NULL THEN 'customer_id'
                   WHEN product_id IS NULL THEN 'product_id'
                   WHEN price IS NULL THEN 'price'
                   WHEN quantity IS NULL THEN 'quantity' END AS reason
    FROM (SELECT line_id, line, len(fields)::INT AS field_count,
                 {integer_sql("fields[1]", "BIGINT")} AS transaction_id,
                 {integer_sql("fields[2]", "BIGINT")} AS customer_id,
                 {integer_sql("fields[3]", "BIGINT")} AS product_id,
                 fields[4] AS product_name, fields[5] AS category,
                 {decimal_sql("fields[6]")} AS price, {integer_sql("fields[7]", "INT")} AS quantity
          FROM (SELECT *, string_split(line, ',') AS fields FROM transaction_lines)))"""

_REVENUE = f"round(sum({exact_decimal_sql('price')} * quantity), 2)"

TRANSACTIONS_PARSE = f"""
SELECT transaction_id, customer_id, product_id, product_name, category, price, quantity
FROM {_VALIDATED_LINES}
WHERE reason IS NULL
"""

TRANSACTIONS_REJECTS = f"""
SELECT line_id, line, field_count, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""

TRANSACTIONS_HIGH_QUANTITY = f"{TRANSACTIONS_PARSE} AND quantity > 1"

TRANSACTIONS_ELECTRONICS = f"{TRANSACTIONS_PARSE} AND category = 'Electronics'"

TRANSACTIONS_PRODUCT_NAMES = f"SELECT product_name FROM ({TRANSACTIONS_PARSE})"

TRANSACTIONS_WITH_POINTS = (
    f"SELECT *, 500 AS points_obtained FROM ({TRANSACTIONS_PARSE})"
)

TRANSACTIONS_PRICE_LABEL = (
    f'SELECT * RENAME (price AS "price(in $)") FROM ({TRANSACTIONS_PARSE})'
)

CUSTOMER_PURCHASES = f"""
SELECT customer_id, count(*) AS transactions, sum(quantity)::BIGINT AS units,
       {_REVENUE}::DOUBLE AS spend, list_sort(list(DISTINCT product_name)) AS products
FROM ({TRANSACTIONS_PARSE})
GROUP BY 1
"""

CATEGORY_TOP_PRODUCTS = f"""
SELECT category, product_id, sum(quantity)::BIGINT AS units, {_REVENUE}::DOUBLE AS revenue,
       (dense_rank() OVER (PARTITION BY category ORDER BY {_REVENUE} DESC))::INT AS revenue_rank
FROM ({TRANSACTIONS_PARSE})
GROUP BY 1, 2
QUALIFY revenue_rank <= 3
"""

CATEGORY_RETURNS = f"""
SELECT category, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       round(coalesce(-sum({exact_decimal_sql("price")} * quantity) FILTER (quantity < 0), 0), 2)::DOUBLE
           AS refunds,
       {_REVENUE}::DOUBLE AS net_revenue, units_returned / nullif(units_sold, 0) AS return_rate
FROM ({TRANSACTIONS_PARSE})
GROUP BY 1
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM ({TRANSACTIONS_PARSE}) WHERE quantity > 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM bought)
SELECT one.product_id,
       (row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id))::INT
           AS place,
       other.product_id AS other_product_id, count(*) AS shared_buyers,
       count(*) / one.buyers AS confidence,
       confidence / (other.buyers / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift
FROM counted one
JOIN counted other ON one.customer_id = other.customer_id AND one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.buyers, other.buyers
QUALIFY place <= 5
"""
