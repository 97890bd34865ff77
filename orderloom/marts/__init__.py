"""Analyst-facing data marts, each covering both order systems."""
