"""Readers with declared schemas: Parquet source tables, JDBC tables, report CSV files."""
