"""Resolve company addresses and build an ownership graph on Apache Spark."""

__version__ = "0.1.0"
