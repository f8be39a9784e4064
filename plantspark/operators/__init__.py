"""DataFrame operators that Spark lacks. They take column names and contain no factory-specific logic."""
