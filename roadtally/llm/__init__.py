"""Text corpus preparation for language-model training: filtering, deduplication, mixing, search and output formats."""
