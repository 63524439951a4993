"""Readers for bronze inputs: Parquet tables, CSV exports, JSON rows, JDBC."""
