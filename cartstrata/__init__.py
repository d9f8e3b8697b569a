"""Bronze, silver and gold layers for marketplace sales data, built on PySpark."""

__version__ = "0.1.0"
