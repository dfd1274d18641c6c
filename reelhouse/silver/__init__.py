"""Silver: seven typed, cleaned and deduplicated tables, rebuilt from Bronze."""
