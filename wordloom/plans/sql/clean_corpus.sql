WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
cleaned AS (
  SELECT post_id AS doc_id, regexp_replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{N}_])(?:' || (SELECT string_agg(word, '|' ORDER BY word DESC) FROM (SELECT DISTINCT word FROM stop_words)) || ')([^\p{L}\p{N}_]|$)', '\1\2', 'g'), 'İ', 'i̇')), '\p{P}', '', 'g') AS clean_text FROM cur
)
SELECT doc_id, clean_text FROM cleaned
