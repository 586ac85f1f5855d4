"""Structured Streaming jobs: file streams over landed objects, reviews and page fetches."""
