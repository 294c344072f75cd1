-- check_unique_combination: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT "date", campaign_id, CAST(count(*) AS BIGINT) AS n_records
FROM ad_insights
GROUP BY "date", campaign_id
HAVING count(*) > 1
