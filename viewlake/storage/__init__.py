"""Catalog tables, their declarations, and the shared scratch space."""
