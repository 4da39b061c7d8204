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
c AS (SELECT doc_id, word, count(*) AS n FROM toks GROUP BY doc_id, word),
r AS (SELECT *, rank() OVER (PARTITION BY doc_id ORDER BY n DESC) AS rk FROM c),
m AS (SELECT word, avg(n) AS mean_n FROM r WHERE rk <= 10 GROUP BY word)
SELECT word, mean_n, CAST(row_number() OVER (ORDER BY mean_n, word) AS INTEGER) AS ord FROM m
