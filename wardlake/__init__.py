"""Spark pipelines that turn clinic operations workbooks into validated stores and reports."""

__version__ = "0.1.0"
