"""Input sources: Parquet tables, the log folder, topics and the margin service."""
