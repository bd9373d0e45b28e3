"""Structured Streaming jobs that incrementally update stored tables.

Files can arrive weeks late and must still be processed, so no job uses a watermark. Where that
would let Spark's state store grow with the number of positions, the target table holds the state
instead: each micro-batch is aggregated and merged with the stored rows for its dates only.
"""
