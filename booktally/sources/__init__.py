"""Input readers for typed tables and raw CSV files."""
