-- scan_ad_insights: DuckDB statement over the raw tables registered as views; a test of the Spark job.
SELECT "date", campaign_id, spend, impressions, clicks, _dlt_load_id FROM ad_insights
