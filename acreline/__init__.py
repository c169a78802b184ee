"""Collect, validate, assemble and publish land datasets on Apache Spark."""

__version__ = "0.1.0"
