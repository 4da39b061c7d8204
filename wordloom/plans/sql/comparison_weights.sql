WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
), pol AS (
  SELECT word, bool_or(sentiment = 'positive') AS is_pos, bool_or(sentiment = 'negative') AS is_neg
  FROM sentiment_words WHERE lexicon = 'polarity' GROUP BY word
),
cnt AS (SELECT word, count(*) AS n FROM toks GROUP BY word),
mat AS (
  SELECT word, CAST(CASE WHEN is_pos THEN n ELSE 0 END AS BIGINT) AS positive,
         CAST(CASE WHEN is_neg THEN n ELSE 0 END AS BIGINT) AS negative
  FROM cnt JOIN pol USING (word)
),
tot AS (SELECT sum(positive) AS tp, sum(negative) AS tn FROM mat),
sh AS (SELECT word, CASE WHEN tp > 0 THEN positive / tp ELSE 0 END AS sp,
              CASE WHEN tn > 0 THEN negative / tn ELSE 0 END AS sn FROM mat, tot),
w AS (SELECT word, CASE WHEN sp - (sp + sn) / 2 > sn - (sp + sn) / 2 THEN 'positive' ELSE 'negative' END AS sentiment,
             greatest(sp - (sp + sn) / 2, sn - (sp + sn) / 2) AS weight FROM sh),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY weight DESC, word) AS INTEGER) AS rank FROM w)
SELECT word, sentiment, weight, rank FROM r WHERE rank <= 100
