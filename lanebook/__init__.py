"""Sales and stock analytics for fleets of vending machines, on Apache Spark."""

__version__ = "0.2.0"
