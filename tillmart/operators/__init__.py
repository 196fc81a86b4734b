"""Domain-agnostic DataFrame operations that are robust to key skew."""
