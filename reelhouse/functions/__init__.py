"""Column expressions for parsing dirty strings. Invalid input returns null instead of raising an error."""
