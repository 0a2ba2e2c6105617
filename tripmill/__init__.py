"""Load, validate and analyse monthly taxi-trip feeds with Apache Spark."""

__version__ = "0.1.0"
