"""Building, repairing, compacting and exporting the summary tables."""
