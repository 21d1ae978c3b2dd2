-- uses: synced_documents
SELECT * EXCLUDE (log_partition, log_offset) FROM synced_documents
