-- source_freshness: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT
    'shopify' AS source,
    max_loaded_at,
    CAST(epoch(TIMESTAMP '2026-07-02 05:45:00') - epoch(max_loaded_at) AS BIGINT) AS age_seconds,
    CASE
        WHEN max_loaded_at IS NULL THEN 'error'
        WHEN epoch(TIMESTAMP '2026-07-02 05:45:00') - epoch(max_loaded_at) > 172800 THEN 'error'
        WHEN epoch(TIMESTAMP '2026-07-02 05:45:00') - epoch(max_loaded_at) > 93600 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT max(make_timestamp(CAST(round(CAST(_dlt_load_id AS DECIMAL(18,8)), 0) AS BIGINT) * 1000000)) AS max_loaded_at
    FROM shop_orders
)
UNION ALL
SELECT
    'meta_ads' AS source,
    max_loaded_at,
    CAST(epoch(TIMESTAMP '2026-07-02 05:45:00') - epoch(max_loaded_at) AS BIGINT) AS age_seconds,
    CASE
        WHEN max_loaded_at IS NULL THEN 'error'
        WHEN epoch(TIMESTAMP '2026-07-02 05:45:00') - epoch(max_loaded_at) > 172800 THEN 'error'
        WHEN epoch(TIMESTAMP '2026-07-02 05:45:00') - epoch(max_loaded_at) > 93600 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT max(make_timestamp(CAST(round(CAST(_dlt_load_id AS DECIMAL(18,8)), 0) AS BIGINT) * 1000000)) AS max_loaded_at
    FROM ad_insights
)
