"""Structured Streaming jobs over readings read as a stream in arrival order."""
