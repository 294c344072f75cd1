-- incomplete_load_packages: DuckDB statement over the raw tables registered as views; a test of the Spark job.
WITH
per_load AS (
    SELECT 'shopify' AS source, _dlt_load_id AS load_id, CAST(count(*) AS BIGINT) AS n_rows
    FROM shop_orders
    GROUP BY _dlt_load_id
    UNION ALL
    SELECT 'meta_ads', _dlt_load_id, CAST(count(*) AS BIGINT)
    FROM ad_insights
    GROUP BY _dlt_load_id
)
SELECT p.source, p.load_id, p.n_rows
FROM per_load AS p
WHERE NOT EXISTS (
    SELECT 1 FROM load_packages AS l
    WHERE l.status = 0 AND l.schema_name = p.source AND l.load_id = p.load_id
)
