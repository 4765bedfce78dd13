"""Analytics for large follower and page graphs, written as Spark DataFrame jobs."""

__version__ = "0.1.0"
