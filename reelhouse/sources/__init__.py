"""Data sources and sinks: landing zones, lakehouse tables and shared scratch space."""
