"""Find, rank and explain suspicious supplier invoices with Apache Spark."""

__version__ = "0.1.0"
