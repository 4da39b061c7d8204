WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
), stopx AS (SELECT word FROM stop_words UNION SELECT 'coronavirus' UNION SELECT 'covid'), names AS (
  SELECT lower(replace(name, 'İ', 'i̇')) AS name,
         CASE WHEN bool_or(kind = 'first') THEN '[FIRST_NAME]' ELSE '[LAST_NAME]' END AS type
  FROM person_names GROUP BY 1
)
SELECT doc_id, string_agg(coalesce(names.type, word), ' ' ORDER BY pos) AS text_anon,
       string_agg(word, ' ' ORDER BY pos) AS nostop
FROM toks LEFT JOIN names ON names.name = toks.word
WHERE word NOT IN (SELECT word FROM stopx) GROUP BY doc_id
