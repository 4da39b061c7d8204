WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
), stopx AS (SELECT word FROM stop_words UNION SELECT 'coronavirus' UNION SELECT 'covid'),
k AS (SELECT doc_id, word, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS INTEGER) AS i
      FROM toks WHERE word NOT IN (SELECT word FROM stopx))
SELECT a.doc_id, a.i AS pos, a.word || ' ' || b.word AS ngram
FROM k a JOIN k b ON a.doc_id = b.doc_id AND b.i = a.i + 1
