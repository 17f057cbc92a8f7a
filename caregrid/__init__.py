"""Build, audit and search a medical provider directory with Apache Spark."""

__version__ = "0.1.0"
