"""Sales and profitability analytics on Spark: staging, a star schema, metrics, marts and checks."""

__version__ = "0.1.0"
