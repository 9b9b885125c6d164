"""PySpark jobs for data quality and service analytics on citizen requests."""

__version__ = "0.1.0"
