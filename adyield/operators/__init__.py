"""DataFrame operators of the report: versions, staging, metrics, report, checks, alerts."""
