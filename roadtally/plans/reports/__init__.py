"""Reports on the reading archive."""
