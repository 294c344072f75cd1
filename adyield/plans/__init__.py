"""Whole jobs: the report build, the nightly refresh, the morning alert and incremental runs."""
