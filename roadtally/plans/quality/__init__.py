"""Data quality audits for sensors, streams and stored summaries."""
