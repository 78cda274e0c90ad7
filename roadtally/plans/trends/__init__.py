"""Trend analysis over the summary tables."""
