"""Twinshelf: product matching across two sellers' catalogs on Spark."""

__version__ = "0.1.0"
