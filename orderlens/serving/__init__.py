"""Model serving: risk decisions and retention messages for JSON scoring requests."""
