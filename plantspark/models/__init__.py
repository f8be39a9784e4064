"""Models trained on historical plant data. Each is saved to a directory and loaded from there for scoring."""
