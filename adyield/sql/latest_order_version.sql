-- latest_order_version: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT order_id, customer_id, created_at, total_price, discount_code, source_name, note, _dlt_load_id, _dlt_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY CAST(_dlt_load_id AS DECIMAL(18,8)) DESC, customer_id DESC NULLS LAST, created_at DESC NULLS LAST,
                 total_price DESC NULLS LAST, discount_code DESC NULLS LAST, source_name DESC NULLS LAST,
                 note DESC NULLS LAST, _dlt_load_id DESC NULLS LAST, _dlt_id DESC NULLS LAST
    ) AS rn
    FROM shop_orders
)
WHERE rn = 1
