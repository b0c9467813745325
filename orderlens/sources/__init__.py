"""Read exports and feeds, and persist result tables to shared storage."""
