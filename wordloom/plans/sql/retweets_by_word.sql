WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
uses AS (
  SELECT DISTINCT post_id, retweet_count, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+')) AS word FROM cur
)
SELECT word, CAST(count(*) AS BIGINT) AS posts, CAST(median(retweet_count) AS DOUBLE) AS median_retweets
FROM uses WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word
