"""Streaming jobs: window counts of arriving passes, de-duplicated counts, merges and forecasts."""
