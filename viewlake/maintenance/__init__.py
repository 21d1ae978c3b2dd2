"""Warehouse maintenance: admin commands, compaction, snapshots and object storage."""
