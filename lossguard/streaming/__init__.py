"""Structured Streaming jobs: the loss monitor, check decoding and round settlement."""
