"""Quayside: ingest, cleanse, model, validate, reconcile and publish data with Spark."""

__version__ = "0.1.0"
