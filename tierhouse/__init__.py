"""Bronze, silver and gold tables from a paginated directory API, built with Spark."""

__version__ = "0.2.0"
