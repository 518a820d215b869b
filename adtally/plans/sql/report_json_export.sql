SELECT * EXCLUDE (batch_id, written_at)
FROM report_documents
