"""Core analytics, implemented as DataFrame-to-DataFrame transformations.

Positions must have NaN replaced with null (see ``sources.inputs.clean_positions``).

Positions are only filtered, joined to a lookup table or aggregated. Window partitions and collected
lists cover a single series, whose size is bounded by the calendar and the taxonomy. They never
cover a simulation's symbols or a comparison's members, which are unbounded.
"""
