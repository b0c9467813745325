"""General-purpose DataFrame operators that are robust to skewed keys and values."""
