"""Parquet tables that jobs write to.

Each write goes to a staging folder and is committed with a single rename, so readers never see
partial output. Committed files are never modified or deleted. Like Spark's streaming checkpoints,
this requires a file system with atomic renames. The report store and the audience state support
concurrent appends from multiple jobs; all other tables are single-writer.
"""
