"""General DataFrame operators: linkage, windows, episodes, statistics, curves, models."""
