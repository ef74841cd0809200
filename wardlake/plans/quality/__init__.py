"""Data-quality jobs: constraint checks, strict schema migration and store reconciliation."""
