"""Structured Streaming: live views over the observations log and the incremental ingest of new export files."""
