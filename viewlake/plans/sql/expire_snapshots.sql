-- uses: expired
SELECT *, (SELECT count(*) FROM snapshot_files f WHERE f.snapshot_id = e.snapshot_id) AS listed_files
FROM expired e
