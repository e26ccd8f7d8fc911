"""PySpark reporting jobs for orders, transactions, infection cases, staff records and text."""

__version__ = "0.1.0"
