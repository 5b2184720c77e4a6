"""Reliability metrics: totals, failure episodes, reading statistics and failure propagation."""
