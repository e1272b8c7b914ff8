"""Structured Streaming over arriving price-event files."""
