"""Spark streaming and batch jobs for a retail chain's invoices, loyalty cards and text feeds."""

__version__ = "0.1.0"
