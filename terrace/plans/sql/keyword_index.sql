SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids, CAST(count(DISTINCT doc_id) AS INTEGER) AS n_docs
FROM documents, (VALUES ('data'), ('The'), ('der'), ('zzqxv')) AS t(term)
WHERE text IS NOT NULL AND contains(text, term)
GROUP BY term
