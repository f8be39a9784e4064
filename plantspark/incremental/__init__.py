"""Incremental merges that update stored tables one load at a time, without reprocessing history."""
