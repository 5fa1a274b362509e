"""Ingest, clean and analyse posts from an image-sharing site with Spark."""

__version__ = "0.1.0"
