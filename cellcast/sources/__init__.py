"""Readers and writers for Parquet tables, CSV files, file deliveries and incrementally written tables."""
