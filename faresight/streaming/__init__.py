"""Structured Streaming jobs over the raw trip table as it grows."""
