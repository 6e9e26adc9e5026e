"""Structured Streaming jobs over play-by-play fetches as they land."""
