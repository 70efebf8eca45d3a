"""Connectors: files (Parquet, CSV, text), catalog tables and JDBC databases."""
