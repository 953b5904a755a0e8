"""Structured Streaming jobs. Each runs on live broker topics or on their archive."""
