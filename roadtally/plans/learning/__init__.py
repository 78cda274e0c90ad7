"""Models fitted to the stored summaries."""
