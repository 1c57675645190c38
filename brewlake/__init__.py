"""A Spark lakehouse for the logs of a coffee machine fleet."""

__version__ = "0.1.0"
