WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
cleaned AS (
  SELECT post_id AS doc_id, regexp_replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), 'İ', 'i̇')), '\p{P}', '', 'g') AS clean_text FROM cur
),
terms AS (SELECT doc_id, unnest(regexp_extract_all(clean_text, '[^\s\x{0B}\x{85}\p{Z}]+')) AS term FROM cleaned),
dtm AS (SELECT doc_id, term, CAST(count(*) AS BIGINT) AS n FROM terms WHERE length(term) >= 3 GROUP BY doc_id, term),
nd AS (SELECT count(*) AS documents FROM cur),
s AS (SELECT count(DISTINCT term) AS terms, count(*) FILTER (WHERE n > 0) AS non_zero, max(length(term)) AS mx FROM dtm)
SELECT CAST(documents AS BIGINT) AS documents, CAST(terms AS BIGINT) AS terms, CAST(non_zero AS BIGINT) AS non_zero,
       CAST(documents * terms - non_zero AS BIGINT) AS zero,
       CASE WHEN documents * terms > 0 THEN (documents * terms - non_zero) / (documents * terms) ELSE 0.0 END AS sparsity,
       CAST(coalesce(mx, 0) AS INTEGER) AS max_term_length
FROM nd, s
