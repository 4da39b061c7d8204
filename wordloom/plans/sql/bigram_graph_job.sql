WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
),
pairs AS (
  SELECT a.word AS first, b.word AS second FROM toks a JOIN toks b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1
  WHERE a.word NOT IN (SELECT word FROM stop_words) AND b.word NOT IN (SELECT word FROM stop_words)
),
edges AS (SELECT first, second, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY first, second HAVING count(*) > 1)
SELECT first, second, n FROM edges
