-- uses: synced_documents
SELECT * FROM synced_documents WHERE log_offset IS NOT NULL
