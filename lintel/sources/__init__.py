"""Readers and writers for Parquet tables, CSV files, raw deliveries and mutable tables."""
