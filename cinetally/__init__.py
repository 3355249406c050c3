"""Movie ratings and actor rankings on Apache Spark."""

__version__ = "0.1.0"
