"""Reelhouse: a Bronze, Silver and Gold lakehouse for a dirty film catalogue, built on Spark."""

__version__ = "0.1.0"
