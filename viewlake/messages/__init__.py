"""Decoding, validation and auditing of raw messages, shared by batch and streaming jobs."""
