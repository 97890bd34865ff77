"""Flatten the live storefront's nested records and key/value rows into tables with computed prices."""
