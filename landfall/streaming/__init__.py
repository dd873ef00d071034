"""Streaming jobs: running counts, deduplicated appends and the partitioned fact sink."""
