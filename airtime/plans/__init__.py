"""Batch jobs that load, merge and maintain stored tables."""
