"""Batch jobs that load, read, audit and repair the watch history table."""
