WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
arr AS (
  SELECT post_id AS doc_id, regexp_extract_all(text, '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+|[^\s\x{0B}\x{85}\p{Z}]') AS w FROM cur
),
toks AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM arr
),
lex AS (
  SELECT word, lemma, upos, xpos FROM tag_lexicon
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY weight DESC, upos, xpos) = 1
),
t AS (SELECT doc_id, pos AS token_id, word AS token, lower(replace(word, 'İ', 'i̇')) AS lower_token FROM toks),
suf AS (
  SELECT t.doc_id, t.token_id, arg_max(s.upos, length(s.suffix)) AS upos, arg_max(s.xpos, length(s.suffix)) AS xpos
  FROM t JOIN suffix_rules s ON ends_with(t.lower_token, s.suffix) AND length(t.lower_token) > length(s.suffix)
  GROUP BY t.doc_id, t.token_id
),
tagged AS (
  SELECT t.doc_id, t.token_id, t.token, t.lower_token,
    coalesce(lex.lemma, t.lower_token) AS lemma,
    coalesce(lex.upos, suf.upos, CASE WHEN NOT regexp_matches(t.token, '[\p{L}\p{N}]') THEN 'PUNCT'
      WHEN regexp_matches(t.token, '^\p{N}') THEN 'NUM' WHEN regexp_matches(t.token, '^\p{Lu}') THEN 'PROPN'
      ELSE 'NOUN' END) AS upos,
    coalesce(lex.xpos, suf.xpos, CASE WHEN NOT regexp_matches(t.token, '[\p{L}\p{N}]') THEN '.'
      WHEN regexp_matches(t.token, '^\p{N}') THEN 'CD' WHEN regexp_matches(t.token, '^\p{Lu}') THEN 'NNP'
      ELSE 'NN' END) AS xpos
  FROM t LEFT JOIN lex ON lex.word = t.lower_token
  LEFT JOIN suf ON suf.doc_id = t.doc_id AND suf.token_id = t.token_id
),
k AS (SELECT 'upos' AS tag_kind, upos AS tag FROM tagged UNION ALL SELECT 'xpos', xpos FROM tagged),
c AS (SELECT tag_kind, tag, CAST(count(*) AS BIGINT) AS freq FROM k WHERE tag IS NOT NULL GROUP BY 1, 2)
SELECT tag_kind, tag, freq, freq * 100.0 / sum(freq) OVER (PARTITION BY tag_kind) AS freq_pct FROM c
