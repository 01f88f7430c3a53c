WITH t AS (
    SELECT doc_id, lang, source, list_filter(regexp_split_to_array(text, '\s+'), lambda x: x <> '') AS toks
    FROM documents WHERE text IS NOT NULL
), c AS (
    SELECT doc_id, lang, source, toks, unnest(range(0, greatest(CAST(ceil((len(toks) - 50) / 150.0) AS BIGINT), 1))) AS i
    FROM t WHERE len(toks) > 0
)
SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, array_to_string(toks[i * 150 + 1 : i * 150 + 200], ' ') AS chunk_text,
       CAST(len(toks[i * 150 + 1 : i * 150 + 200]) AS INTEGER) AS n_tokens, lang, source
FROM c
