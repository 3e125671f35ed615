"""Batch jobs that read the feeds and maintain the stored tables."""
