"""Data sources and sinks: topics, summary stores and file-based tables."""
