WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
cleaned AS (
  SELECT post_id AS doc_id, regexp_replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), 'İ', 'i̇')), '\p{P}', '', 'g') AS clean_text FROM cur
),
terms AS (SELECT doc_id, unnest(regexp_extract_all(clean_text, '[^\s\x{0B}\x{85}\p{Z}]+')) AS term FROM cleaned),
dtm AS (SELECT doc_id, term, CAST(count(*) AS BIGINT) AS n FROM terms WHERE length(term) >= 3 GROUP BY doc_id, term),
td AS (SELECT doc_id FROM dtm GROUP BY doc_id ORDER BY sum(n) DESC, doc_id LIMIT 10),
tt AS (SELECT term FROM dtm GROUP BY term ORDER BY sum(n) DESC, term LIMIT 10)
SELECT td.doc_id, tt.term, CAST(coalesce(dtm.n, 0) AS BIGINT) AS n
FROM td CROSS JOIN tt LEFT JOIN dtm ON dtm.doc_id = td.doc_id AND dtm.term = tt.term
