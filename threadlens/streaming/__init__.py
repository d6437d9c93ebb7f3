"""Structured Streaming variants of the discovery, ingest and labelling jobs."""
