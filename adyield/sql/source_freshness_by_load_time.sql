-- source_freshness_by_load_time: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT
    s.source,
    p.max_loaded_at,
    CAST((epoch_us(TIMESTAMP '2026-07-02 05:45:00') - epoch_us(p.max_loaded_at)) AS DOUBLE) / 1000000.0 AS age_seconds,
    CASE
        WHEN p.max_loaded_at IS NULL THEN 'error'
        WHEN epoch_us(TIMESTAMP '2026-07-02 05:45:00') - epoch_us(p.max_loaded_at) > 172800000000 THEN 'error'
        WHEN epoch_us(TIMESTAMP '2026-07-02 05:45:00') - epoch_us(p.max_loaded_at) > 93600000000 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (VALUES ('shopify'), ('meta_ads')) AS s(source)
LEFT JOIN (
    SELECT schema_name AS source, max(inserted_at) AS max_loaded_at
    FROM load_packages
    WHERE status = 0
    GROUP BY schema_name
) AS p ON p.source = s.source
