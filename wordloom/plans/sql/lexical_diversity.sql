WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
s AS (
  SELECT post_id AS doc_id,
         string_split(lower(replace(trim(regexp_replace(text, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), ' '), 'İ', 'i̇')), ' ') AS p
  FROM cur
)
SELECT doc_id, CAST(len(list_distinct(p)) AS DOUBLE) / len(p) AS lexical_diversity FROM s
