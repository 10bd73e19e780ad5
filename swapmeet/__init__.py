"""Spark jobs for a peer-to-peer marketplace: ingestion, maintenance, reporting and analytics."""

__version__ = "0.1.0"
