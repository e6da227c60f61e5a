"""Structured Streaming jobs: validated ingest, feed-file ingest, live trips, revenue and fleet activity."""
