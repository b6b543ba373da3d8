"""Load basketball box scores into a validated game-log table and analyse it with Spark."""

__version__ = "0.2.0"
