"""Graph analysis of the catalogue: ids connected by shared keys and people connected by shared films."""
