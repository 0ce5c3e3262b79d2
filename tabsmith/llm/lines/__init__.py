"""Cross-document line deduplication using only DataFrame operations."""
