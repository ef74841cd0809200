"""Ingestion jobs that validate workbooks and sheets and load them into tables."""
