"""Inputs: Parquet tables, dataset descriptors, CSV files and tables of raw lines."""
