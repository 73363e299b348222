"""Readers for date-partitioned CSV and Parquet, catalog tables and relational databases."""
