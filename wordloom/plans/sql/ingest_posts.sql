WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
)
SELECT post_id, created_at AT TIME ZONE 'UTC' AS created_at, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       user_handle, lower(trim(lang)) AS lang, text, reply_to, retweet_count
FROM cur WHERE created_at IS NOT NULL AND text IS NOT NULL AND regexp_matches(text, '[^\s\x{0B}\x{85}\p{Z}]')
