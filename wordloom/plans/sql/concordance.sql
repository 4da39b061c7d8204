WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (SELECT post_id AS doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur),
toks AS (SELECT doc_id, w, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS query FROM arr)
SELECT query, doc_id, pos,
  array_to_string(list_slice(w, greatest(pos - 4, 1), pos), ' ') AS before,
  array_to_string(list_slice(w, pos + 2, pos + 6), ' ') AS after
FROM toks WHERE query IN (SELECT lower(word) FROM query_words)
