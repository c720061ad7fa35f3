"""Box score pipelines: the deduplicated game details table, player dimension and team standings."""
