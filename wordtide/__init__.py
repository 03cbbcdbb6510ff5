"""Word analytics for text in topics, files and tables, built on Spark SQL and Structured Streaming."""

__version__ = "0.1.0"
