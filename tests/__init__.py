"""Tests for the orderloom jobs."""
