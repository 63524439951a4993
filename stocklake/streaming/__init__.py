"""Structured Streaming jobs over arriving snapshot loads, exports and insert requests."""
