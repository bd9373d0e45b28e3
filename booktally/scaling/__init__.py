"""Skew-tolerant utilities for joining, ranking and pairing rows."""
