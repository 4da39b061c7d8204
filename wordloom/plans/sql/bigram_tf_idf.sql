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
  SELECT a.doc_id, a.word || ' ' || b.word AS bigram
  FROM toks a JOIN toks b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1
  WHERE a.word NOT IN (SELECT word FROM stop_words) AND b.word NOT IN (SELECT word FROM stop_words)
),
c AS (SELECT doc_id, bigram, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY doc_id, bigram),
t AS (SELECT doc_id, sum(n) AS total FROM c GROUP BY doc_id),
d AS (SELECT bigram, count(*) AS df FROM c GROUP BY bigram),
nd AS (SELECT count(*) AS n_docs FROM t)
SELECT c.doc_id, c.bigram, c.n, c.n / t.total AS tf, ln(nd.n_docs / d.df) AS idf,
       (c.n / t.total) * ln(nd.n_docs / d.df) AS tf_idf
FROM c JOIN t USING (doc_id) JOIN d USING (bigram), nd
