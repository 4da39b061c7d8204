WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
), stopx AS (SELECT word FROM stop_words UNION SELECT 'coronavirus' UNION SELECT 'covid'),
lem AS (SELECT word, min(lemma) AS lemma FROM lemma_pairs GROUP BY word)
SELECT doc_id, string_agg(coalesce(lem.lemma, word), ' ' ORDER BY pos) AS lemmas
FROM toks LEFT JOIN lem USING (word) WHERE word NOT IN (SELECT word FROM stopx) GROUP BY doc_id
