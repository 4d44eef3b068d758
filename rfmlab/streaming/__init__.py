"""Incremental jobs: the till stream (Structured Streaming) and the feed loader."""
