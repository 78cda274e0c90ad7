"""Datasets for the dashboard."""
