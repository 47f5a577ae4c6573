"""Bronze, silver and gold tables of metered cab trips, built with Apache Spark."""

__version__ = "0.1.0"
