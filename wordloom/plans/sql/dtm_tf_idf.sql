WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
cleaned AS (
  SELECT post_id AS doc_id, regexp_replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), 'İ', 'i̇')), '\p{P}', '', 'g') AS clean_text FROM cur
),
terms AS (SELECT doc_id, unnest(regexp_extract_all(clean_text, '[^\s\x{0B}\x{85}\p{Z}]+')) AS term FROM cleaned),
dtm AS (SELECT doc_id, term, CAST(count(*) AS BIGINT) AS n FROM terms WHERE length(term) >= 3 GROUP BY doc_id, term),
nd AS (SELECT count(*) AS n_docs FROM cur),
t AS (SELECT doc_id, sum(n) AS total FROM dtm GROUP BY doc_id),
d AS (SELECT term, count(*) AS df FROM dtm GROUP BY term)
SELECT dtm.doc_id, dtm.term, (dtm.n / t.total) * log2(nd.n_docs / d.df) AS tf_idf
FROM dtm JOIN t USING (doc_id) JOIN d USING (term), nd
