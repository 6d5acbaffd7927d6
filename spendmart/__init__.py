"""Public-spending and retail analytics on Spark: a star-schema mart, reports, checks, streams and models."""

__version__ = "0.1.0"
