"""P&L attribution, risk and strategy comparison for end-of-day positions, on Apache Spark.

A *simulation* is the name of one trading strategy's positions. A *group* is a sector or a
bizsector, the two *levels* of the industry taxonomy. A *comparison* is an ordered list of
simulations; the first one that has data is its *baseline*.
"""

__version__ = "0.1.0"
