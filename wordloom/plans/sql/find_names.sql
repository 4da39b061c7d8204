WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(text, '[^\s\x{0B}\x{85}\p{Z}]+') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
)
SELECT doc_id, pos, word AS token FROM toks WHERE word IN (SELECT name FROM person_names)
