"""Retail order and cancellation events on Spark: publish, ingest, model, reload and analyse."""

__version__ = "0.1.0"
