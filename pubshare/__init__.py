"""Daily and weekly reporting for a publisher revenue-share programme, on Spark."""

__version__ = "0.1.0"
