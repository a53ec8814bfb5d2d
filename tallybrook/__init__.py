"""PySpark batch reports, streaming reports and models over CSV files and JSON message feeds."""

__version__ = "0.2.0"
