WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
),
e AS (
  SELECT word,
         bool_or(sentiment = 'anger') AS anger,
         bool_or(sentiment = 'anticipation') AS anticipation,
         bool_or(sentiment = 'disgust') AS disgust,
         bool_or(sentiment = 'fear') AS fear,
         bool_or(sentiment = 'joy') AS joy,
         bool_or(sentiment = 'sadness') AS sadness,
         bool_or(sentiment = 'surprise') AS surprise,
         bool_or(sentiment = 'trust') AS trust
  FROM sentiment_words
  WHERE lexicon = 'emotion' AND sentiment IN ('anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust')
  GROUP BY word
)
SELECT doc_id,
       CAST(count(*) FILTER (WHERE anger) AS BIGINT) AS anger,
       CAST(count(*) FILTER (WHERE anticipation) AS BIGINT) AS anticipation,
       CAST(count(*) FILTER (WHERE disgust) AS BIGINT) AS disgust,
       CAST(count(*) FILTER (WHERE fear) AS BIGINT) AS fear,
       CAST(count(*) FILTER (WHERE joy) AS BIGINT) AS joy,
       CAST(count(*) FILTER (WHERE sadness) AS BIGINT) AS sadness,
       CAST(count(*) FILTER (WHERE surprise) AS BIGINT) AS surprise,
       CAST(count(*) FILTER (WHERE trust) AS BIGINT) AS trust
FROM toks LEFT JOIN e USING (word) GROUP BY doc_id
