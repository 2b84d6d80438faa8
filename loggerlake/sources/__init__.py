"""Readers and writers: input tables, export files, logger dialects, archive storage."""
