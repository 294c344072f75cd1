"""adyield: a daily ad-spend return report built on Spark DataFrames.

The library turns repeatedly loaded shop orders and ad-platform campaign figures into a
gap-free daily report of blended return on ad spend (ROAS) and customer acquisition cost
(CAC), with trailing seven-day figures, data checks, source freshness and alert messages.

Every step is a function from DataFrames to a DataFrame (or a Column helper), so the whole
report is one logical plan that Spark's optimizer can prune, push down and re-plan at run time.
"""

__version__ = "0.1.0"
