"""Feed definitions, file formats and table storage."""
