"""Gold layer: the star schema and document mart, rebuilt from Silver."""
