"""Sessions, cohorts, quality checks, loads and backfills for daily data, on PySpark."""

__version__ = "0.1.0"
