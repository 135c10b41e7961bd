"""Structured Streaming jobs, and utilities for replaying log tables through them."""
