"""A helpdesk data warehouse on Spark: ingestion, staging, data marts and reporting."""

__version__ = "0.1.0"
