"""tickloom: market time-series analytics as composable Spark DataFrame jobs.

The package turns landed provider payloads and trade feeds into typed raw
tables, builds daily / intraday / forecast analytics tables from them, keeps
type-2 version history, checks data quality and freshness, and computes the
summary tables a dashboard reads.  Every function takes and returns Spark
DataFrames (or reads and writes paths it is given); nothing is pulled to the
driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
