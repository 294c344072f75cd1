-- check_not_null: DuckDB statement over the raw tables registered as views; a test of the Spark job.
WITH
staged_order_rows AS (
    SELECT
        order_id AS raw_order_id,
        CAST(order_id AS VARCHAR) AS order_id,
        CAST(customer_id AS VARCHAR) AS customer_id,
        created_at AS created_at_utc,
        CAST(timezone('Europe/Berlin', timezone('UTC', created_at)) AS DATE) AS order_date,
        CAST(round(CAST(total_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS order_value_eur,
        nullif(regexp_replace(discount_code, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS discount_code,
        CAST(_dlt_load_id AS DECIMAL(18,8)) AS load_number
    FROM shop_orders
),
staged_orders AS (
    SELECT order_id, customer_id, created_at_utc, order_date, order_value_eur, discount_code
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY raw_order_id
            ORDER BY load_number DESC, customer_id DESC NULLS LAST, created_at_utc DESC NULLS LAST,
                     order_date DESC NULLS LAST, order_value_eur DESC NULLS LAST, discount_code DESC NULLS LAST
        ) AS rn
        FROM staged_order_rows
    )
    WHERE rn = 1
)
SELECT order_id, customer_id, order_date, order_value_eur
FROM staged_orders
WHERE order_id IS NULL OR order_value_eur IS NULL
