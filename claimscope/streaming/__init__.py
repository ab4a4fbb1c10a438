"""Structured Streaming jobs: file ingest and a running breach monitor."""
