-- check_unique: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT order_id, CAST(count(*) AS BIGINT) AS n_records
FROM shop_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
