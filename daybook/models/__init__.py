"""Models that learn thresholds, scores and segments from data."""
