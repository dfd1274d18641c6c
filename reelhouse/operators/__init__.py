"""Domain-agnostic DataFrame operators that take keys, sort orders and column names as arguments."""
