"""Storage for result tables, in which each run overwrites only the data in its own scope."""
