"""Usage-based billing on Spark: from raw events to verifiable invoices."""

__version__ = "0.1.0"
