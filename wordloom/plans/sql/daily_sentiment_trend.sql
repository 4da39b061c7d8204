WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, created_at, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur
),
toks AS (
  SELECT doc_id, created_at, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
), pol AS (
  SELECT word, bool_or(sentiment = 'positive') AS is_pos, bool_or(sentiment = 'negative') AS is_neg
  FROM sentiment_words WHERE lexicon = 'polarity' GROUP BY word
),
scored AS (
  SELECT doc_id, any_value(created_at) AS created_at,
         CAST(count(*) FILTER (WHERE is_pos) AS BIGINT) AS positive,
         CAST(count(*) FILTER (WHERE is_neg) AS BIGINT) AS negative
  FROM toks LEFT JOIN pol USING (word) GROUP BY doc_id
),
cls AS (
  SELECT *, positive - negative AS overall_score,
         CASE WHEN positive > negative THEN 'positive' WHEN positive < negative THEN 'negative' ELSE 'neutral' END AS overall_class
  FROM scored
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) FILTER (WHERE overall_class = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE overall_class = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE overall_class = 'neutral') AS BIGINT) AS neutral,
       avg(overall_score) AS mean_score
FROM cls WHERE created_at IS NOT NULL GROUP BY 1
