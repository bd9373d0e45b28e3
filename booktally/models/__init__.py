"""Statistical models over the results: similarity, blends, factors, styles and forecasts.

NumPy runs inside tasks, on one simulation's days or on a tile of bounded size. Whatever is random
has a fixed seed, so the same input gives the same output.
"""
