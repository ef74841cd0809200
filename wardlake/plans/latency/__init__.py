"""Benchmark report latency on both layouts and summarise the measurements."""
