"""Event analytics for an online shop on PySpark: hot items and URLs, login attacks and unpaid orders."""

__version__ = "0.1.0"
