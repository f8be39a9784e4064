"""Batch jobs. Each reads and writes the given folders and is safe to rerun."""
