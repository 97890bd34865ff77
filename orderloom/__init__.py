"""Spark jobs that merge a live storefront and a legacy order system into one warehouse."""

__version__ = "0.2.0"
