"""Batch jobs. Each reads from and writes to the given locations, and is safe to rerun.

The pipeline order is ``combine``, ``analyze``, ``report``, ``compare``, ``insights`` and
``charts``; ``full_run`` runs them in sequence. ``refresh``, ``history`` and ``mapping_updates``
keep stored tables up to date.
"""
