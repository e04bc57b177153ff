"""Outputs: archiving Parquet publishes and single-file CSV exports."""
