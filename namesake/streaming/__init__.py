"""Structured Streaming jobs. None uses a watermark: each row is counted once, even if it is late or duplicated."""
