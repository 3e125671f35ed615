"""Structured Streaming jobs that apply feed files to a store as they arrive."""
