"""Ingestion and publishing of messages and readings."""
