"""Structured Streaming jobs that keep tables up to date between the daily runs.

The jobs accept arbitrarily late data, so they do not use watermarks. State is stored in RocksDB.
"""
