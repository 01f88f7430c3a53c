SELECT doc_id, tok AS term, count(*) AS n_occurrences
FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '\s+')) AS tok FROM documents WHERE text IS NOT NULL)
WHERE tok IN ('the', 'de', 'und', 'data')
GROUP BY doc_id, tok
