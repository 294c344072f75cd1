-- latest_insight_version: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT "date", campaign_id, campaign_name, account_id, spend, impressions, clicks, reach, _dlt_load_id, _dlt_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY "date", campaign_id
        ORDER BY CAST(_dlt_load_id AS DECIMAL(18,8)) DESC, campaign_name DESC NULLS LAST, account_id DESC NULLS LAST,
                 spend DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST, reach DESC NULLS LAST,
                 _dlt_load_id DESC NULLS LAST, _dlt_id DESC NULLS LAST
    ) AS rn
    FROM ad_insights
)
WHERE rn = 1
