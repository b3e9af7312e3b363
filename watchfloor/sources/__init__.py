"""Readers and writers for Parquet tables, CSV files, versioned tables and the shared scratch directory."""
