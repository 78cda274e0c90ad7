"""Structured Streaming queries over sensor messages, and utilities for running them."""
