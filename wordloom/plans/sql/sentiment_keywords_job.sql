WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
), toks AS (
  SELECT post_id AS doc_id,
         unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+')) AS word
  FROM cur
), pol AS (
  SELECT word, coalesce(bool_or(sentiment = 'positive'), false) AS is_pos, coalesce(bool_or(sentiment = 'negative'), false) AS is_neg
  FROM sentiment_words WHERE lexicon = 'polarity' GROUP BY word
), scored AS (
  SELECT doc_id, count(*) FILTER (WHERE is_pos) - count(*) FILTER (WHERE is_neg) AS score
  FROM toks LEFT JOIN pol USING (word) GROUP BY doc_id
), sizes AS (
  SELECT count(*) FILTER (WHERE score > 0) AS np, count(*) FILTER (WHERE score < 0) AS nn FROM scored
), counts AS (
  SELECT word, count(DISTINCT doc_id) FILTER (WHERE score > 0) AS p, count(DISTINCT doc_id) FILTER (WHERE score < 0) AS q
  FROM toks JOIN scored USING (doc_id)
  WHERE score <> 0 AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
  GROUP BY word
)
SELECT word, p AS positive_posts, q AS negative_posts,
       ln((p + 0.5) * (nn - q + 0.5) / ((q + 0.5) * (np - p + 0.5)))
         / sqrt(1 / (p + 0.5) + 1 / (np - p + 0.5) + 1 / (q + 0.5) + 1 / (nn - q + 0.5)) AS score,
       word IN (SELECT word FROM pol WHERE word IS NOT NULL) AS in_lexicon
FROM counts, sizes
