"""Batch jobs that read a source and write to stores."""
