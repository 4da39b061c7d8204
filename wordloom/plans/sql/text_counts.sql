WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
s AS (SELECT post_id AS doc_id, trim(regexp_replace(text, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), ' ') AS t FROM cur)
SELECT doc_id, CAST(length(t) AS BIGINT) AS nchar,
       CAST(len(regexp_extract_all(t, '[^\s\x{0B}\x{85}\p{Z}]+')) AS BIGINT) AS word_count,
       CAST(len(regexp_extract_all(t, '[.!?][^.!?]')) AS BIGINT) AS eos_count
FROM s
