"""Readers for message logs and stored datasets."""
