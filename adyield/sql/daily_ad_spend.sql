-- daily_ad_spend: DuckDB statement over the raw tables registered as views; a test of the Spark job.
WITH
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
daily_spend AS (
    SELECT
        spend_date,
        CAST(sum(spend_eur) AS DECIMAL(18,2)) AS spend_eur,
        CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(clicks) AS BIGINT) AS clicks
    FROM staged_insights
    GROUP BY spend_date
)
SELECT * FROM daily_spend
