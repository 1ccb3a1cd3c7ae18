"""Load XML electricity invoices into flat, typed tables of tax totals with Spark."""

__version__ = "0.1.0"
