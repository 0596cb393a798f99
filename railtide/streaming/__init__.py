"""Structured Streaming jobs over landed board polls."""
