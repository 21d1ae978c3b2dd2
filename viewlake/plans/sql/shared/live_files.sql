SELECT table_ref, f.* FROM catalog_tables JOIN snapshot_files f ON snapshot_id = current_snapshot_id
