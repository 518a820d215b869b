SELECT *, count(DISTINCT written_at) OVER (PARTITION BY batch_id) AS writes
FROM report_documents
QUALIFY written_at = max(written_at) OVER (PARTITION BY batch_id)
