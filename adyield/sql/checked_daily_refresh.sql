-- checked_daily_refresh: DuckDB statement over the raw tables registered as views; a test of the Spark job.
-- The freshness rows, then the nine check rows unless a source is too old; published when no row is an error.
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
),
staged_insight_rows AS (
    SELECT
        "date" AS spend_date,
        CAST(campaign_id AS VARCHAR) AS campaign_id,
        CAST(round(CAST(spend AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS spend_eur,
        impressions,
        clicks,
        CAST(_dlt_load_id AS DECIMAL(18,8)) AS load_number
    FROM ad_insights
),
staged_insights AS (
    SELECT spend_date, campaign_id, spend_eur, impressions, clicks
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY spend_date, campaign_id
            ORDER BY load_number DESC, spend_eur DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST
        ) AS rn
        FROM staged_insight_rows
    )
    WHERE rn = 1
),
first_orders AS (
    SELECT customer_id, min(order_date) AS first_order_date
    FROM staged_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
orders_with_first AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.order_value_eur, o.discount_code, f.first_order_date
    FROM staged_orders AS o
    LEFT JOIN first_orders AS f ON f.customer_id = o.customer_id
),
daily_orders AS (
    SELECT
        order_date,
        CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
        CAST(sum(order_value_eur) AS DECIMAL(18,2)) AS revenue_eur,
        CAST(count(DISTINCT CASE WHEN order_date = first_order_date THEN customer_id END) AS BIGINT) AS new_customers,
        CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS orders_without_customer,
        CAST(count(*) FILTER (WHERE discount_code IS NOT NULL) AS BIGINT) AS orders_with_discount
    FROM orders_with_first
    GROUP BY order_date
),
daily_spend AS (
    SELECT
        spend_date,
        CAST(sum(spend_eur) AS DECIMAL(18,2)) AS spend_eur,
        CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(clicks) AS BIGINT) AS clicks
    FROM staged_insights
    GROUP BY spend_date
),
spine AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) AS t(d)
),
filled AS (
    SELECT
        s.report_date,
        CAST(coalesce(sp.spend_eur, 0) AS DECIMAL(18,2)) AS meta_spend_eur,
        CAST(coalesce(o.revenue_eur, 0) AS DECIMAL(18,2)) AS revenue_eur,
        CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
        CAST(coalesce(o.new_customers, 0) AS BIGINT) AS new_customers,
        CAST(coalesce(sp.clicks, 0) AS BIGINT) AS clicks,
        CAST(coalesce(sp.impressions, 0) AS BIGINT) AS impressions,
        CAST(coalesce(o.orders_with_discount, 0) AS BIGINT) AS orders_with_discount,
        CAST(coalesce(o.orders_without_customer, 0) AS BIGINT) AS orders_without_customer
    FROM spine AS s
    LEFT JOIN daily_spend AS sp ON sp.spend_date = s.report_date
    LEFT JOIN daily_orders AS o ON o.order_date = s.report_date
),
sums AS (
    SELECT
        *,
        CAST(sum(revenue_eur) OVER w AS DECIMAL(18,2)) AS revenue_7d,
        CAST(sum(meta_spend_eur) OVER w AS DECIMAL(18,2)) AS spend_7d,
        CAST(sum(new_customers) OVER w AS BIGINT) AS new_customers_7d
    FROM filled
    WINDOW w AS (ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
report AS (
    SELECT
        report_date,
        meta_spend_eur,
        revenue_eur,
        orders,
        new_customers,
        CASE WHEN (CAST(meta_spend_eur * 100 AS HUGEINT)) IS NULL OR (CAST(revenue_eur * 100 AS HUGEINT)) IS NULL OR (CAST(meta_spend_eur * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST(CASE WHEN (sign(CAST(revenue_eur * 100 AS HUGEINT)) * sign(CAST(meta_spend_eur * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue_eur * 100 AS HUGEINT)) * 1000000000 + abs(CAST(meta_spend_eur * 100 AS HUGEINT))) // (2 * abs(CAST(meta_spend_eur * 100 AS HUGEINT))))) < 0 THEN '-' ELSE '' END || CAST(abs((sign(CAST(revenue_eur * 100 AS HUGEINT)) * sign(CAST(meta_spend_eur * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue_eur * 100 AS HUGEINT)) * 1000000000 + abs(CAST(meta_spend_eur * 100 AS HUGEINT))) // (2 * abs(CAST(meta_spend_eur * 100 AS HUGEINT)))))) // 1000000000 AS VARCHAR) || '.' || lpad(CAST(abs((sign(CAST(revenue_eur * 100 AS HUGEINT)) * sign(CAST(meta_spend_eur * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue_eur * 100 AS HUGEINT)) * 1000000000 + abs(CAST(meta_spend_eur * 100 AS HUGEINT))) // (2 * abs(CAST(meta_spend_eur * 100 AS HUGEINT)))))) % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38,9)) END AS blended_roas,
        CASE WHEN (CAST(new_customers AS HUGEINT) * 100) IS NULL OR (CAST(meta_spend_eur * 100 AS HUGEINT)) IS NULL OR (CAST(new_customers AS HUGEINT) * 100) = 0 THEN NULL ELSE CAST(CASE WHEN (sign(CAST(meta_spend_eur * 100 AS HUGEINT)) * sign(CAST(new_customers AS HUGEINT) * 100) * ((2 * abs(CAST(meta_spend_eur * 100 AS HUGEINT)) * 1000000000 + abs(CAST(new_customers AS HUGEINT) * 100)) // (2 * abs(CAST(new_customers AS HUGEINT) * 100)))) < 0 THEN '-' ELSE '' END || CAST(abs((sign(CAST(meta_spend_eur * 100 AS HUGEINT)) * sign(CAST(new_customers AS HUGEINT) * 100) * ((2 * abs(CAST(meta_spend_eur * 100 AS HUGEINT)) * 1000000000 + abs(CAST(new_customers AS HUGEINT) * 100)) // (2 * abs(CAST(new_customers AS HUGEINT) * 100))))) // 1000000000 AS VARCHAR) || '.' || lpad(CAST(abs((sign(CAST(meta_spend_eur * 100 AS HUGEINT)) * sign(CAST(new_customers AS HUGEINT) * 100) * ((2 * abs(CAST(meta_spend_eur * 100 AS HUGEINT)) * 1000000000 + abs(CAST(new_customers AS HUGEINT) * 100)) // (2 * abs(CAST(new_customers AS HUGEINT) * 100))))) % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38,9)) END AS blended_cac_eur,
        CASE WHEN (CAST(spend_7d * 100 AS HUGEINT)) IS NULL OR (CAST(revenue_7d * 100 AS HUGEINT)) IS NULL OR (CAST(spend_7d * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST(CASE WHEN (sign(CAST(revenue_7d * 100 AS HUGEINT)) * sign(CAST(spend_7d * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue_7d * 100 AS HUGEINT)) * 1000000000 + abs(CAST(spend_7d * 100 AS HUGEINT))) // (2 * abs(CAST(spend_7d * 100 AS HUGEINT))))) < 0 THEN '-' ELSE '' END || CAST(abs((sign(CAST(revenue_7d * 100 AS HUGEINT)) * sign(CAST(spend_7d * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue_7d * 100 AS HUGEINT)) * 1000000000 + abs(CAST(spend_7d * 100 AS HUGEINT))) // (2 * abs(CAST(spend_7d * 100 AS HUGEINT)))))) // 1000000000 AS VARCHAR) || '.' || lpad(CAST(abs((sign(CAST(revenue_7d * 100 AS HUGEINT)) * sign(CAST(spend_7d * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue_7d * 100 AS HUGEINT)) * 1000000000 + abs(CAST(spend_7d * 100 AS HUGEINT))) // (2 * abs(CAST(spend_7d * 100 AS HUGEINT)))))) % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38,9)) END AS blended_roas_7d,
        CASE WHEN (CAST(new_customers_7d AS HUGEINT) * 100) IS NULL OR (CAST(spend_7d * 100 AS HUGEINT)) IS NULL OR (CAST(new_customers_7d AS HUGEINT) * 100) = 0 THEN NULL ELSE CAST(CASE WHEN (sign(CAST(spend_7d * 100 AS HUGEINT)) * sign(CAST(new_customers_7d AS HUGEINT) * 100) * ((2 * abs(CAST(spend_7d * 100 AS HUGEINT)) * 1000000000 + abs(CAST(new_customers_7d AS HUGEINT) * 100)) // (2 * abs(CAST(new_customers_7d AS HUGEINT) * 100)))) < 0 THEN '-' ELSE '' END || CAST(abs((sign(CAST(spend_7d * 100 AS HUGEINT)) * sign(CAST(new_customers_7d AS HUGEINT) * 100) * ((2 * abs(CAST(spend_7d * 100 AS HUGEINT)) * 1000000000 + abs(CAST(new_customers_7d AS HUGEINT) * 100)) // (2 * abs(CAST(new_customers_7d AS HUGEINT) * 100))))) // 1000000000 AS VARCHAR) || '.' || lpad(CAST(abs((sign(CAST(spend_7d * 100 AS HUGEINT)) * sign(CAST(new_customers_7d AS HUGEINT) * 100) * ((2 * abs(CAST(spend_7d * 100 AS HUGEINT)) * 1000000000 + abs(CAST(new_customers_7d AS HUGEINT) * 100)) // (2 * abs(CAST(new_customers_7d AS HUGEINT) * 100))))) % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38,9)) END AS blended_cac_7d_eur,
        clicks,
        impressions,
        orders_with_discount,
        orders_without_customer
    FROM sums
),
summary AS (
    SELECT 'staged_orders' AS relation, 'unique_order_id' AS "check", 'error' AS severity,
        (SELECT count(*) FROM (SELECT order_id FROM staged_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'staged_orders', 'not_null_order_id', 'error', (SELECT count(*) FROM staged_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'staged_orders', 'not_null_order_value_eur', 'error', (SELECT count(*) FROM staged_orders WHERE order_value_eur IS NULL)
    UNION ALL SELECT 'staged_orders', 'min_order_value_eur', 'error', (SELECT count(*) FROM staged_orders WHERE order_value_eur < 0)
    UNION ALL SELECT 'staged_ad_insights', 'unique_spend_date_campaign_id', 'error',
        (SELECT count(*) FROM (SELECT spend_date, campaign_id FROM staged_insights GROUP BY spend_date, campaign_id HAVING count(*) > 1))
    UNION ALL SELECT 'staged_ad_insights', 'min_spend_eur', 'error', (SELECT count(*) FROM staged_insights WHERE spend_eur < 0)
    UNION ALL SELECT 'report', 'unique_report_date', 'error',
        (SELECT count(*) FROM (SELECT report_date FROM report WHERE report_date IS NOT NULL GROUP BY report_date HAVING count(*) > 1))
    UNION ALL SELECT 'report', 'not_null_report_date', 'error', (SELECT count(*) FROM report WHERE report_date IS NULL)
    UNION ALL SELECT 'report', 'spend_without_orders', 'warn', (SELECT count(*) FROM report WHERE meta_spend_eur > 0 AND orders = 0)
),
fresh AS (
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
),
checks AS (
    SELECT source AS relation, 'freshness' AS "check", status FROM fresh
    UNION ALL
    SELECT relation, "check", CASE WHEN failures = 0 THEN 'pass' ELSE severity END
    FROM summary
    WHERE NOT EXISTS (SELECT 1 FROM fresh WHERE status = 'error')
)
SELECT relation, "check", status, NOT EXISTS (SELECT 1 FROM checks WHERE status = 'error') AS published
FROM checks
