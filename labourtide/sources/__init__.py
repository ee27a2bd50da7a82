"""Readers and writers: CSV exports, Parquet tables, upserted tables and relational databases."""
