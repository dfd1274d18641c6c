"""Catalogue reports. Each reads the stored star schema if the directory has one, or else derives what it needs."""
