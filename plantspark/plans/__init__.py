"""DataFrame transformations that build the plant's tables and metrics."""
