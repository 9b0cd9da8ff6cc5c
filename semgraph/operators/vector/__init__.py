"""Search, indexing and write operators for vector tables."""
