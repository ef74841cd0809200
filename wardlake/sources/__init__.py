"""Readers and writers: Parquet tables, workbooks, JSON Lines and relational databases."""
