WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (SELECT post_id AS doc_id, user_handle, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur),
toks AS (SELECT user_handle, unnest(w) AS word FROM arr),
c AS (SELECT user_handle, word, CAST(count(*) AS BIGINT) AS n FROM toks
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY user_handle, word),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY user_handle ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT user_handle, word, n, rank FROM r WHERE rank <= 10
