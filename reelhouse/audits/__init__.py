"""Audits of source data quality and of the impact of cleaning and deduplication."""
