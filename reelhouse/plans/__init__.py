"""The daily pipeline: three tasks that exchange data only through persisted tables."""
