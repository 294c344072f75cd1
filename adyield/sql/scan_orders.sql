-- scan_orders: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT order_id, customer_id, created_at, total_price, discount_code, _dlt_load_id FROM shop_orders
