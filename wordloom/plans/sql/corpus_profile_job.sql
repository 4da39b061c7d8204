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
ns AS (SELECT doc_id, string_agg(word, ' ' ORDER BY pos) AS nostop FROM toks
       WHERE word NOT IN (SELECT word FROM stopx) GROUP BY doc_id),
s AS (SELECT post_id AS doc_id, trim(regexp_replace(text, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), ' ') AS t FROM cur WHERE text IS NOT NULL)
SELECT s.doc_id, s.t AS text, lower(replace(s.t, 'İ', 'i̇')) AS lower_text, ns.nostop,
       CAST(length(s.t) AS BIGINT) AS nchar,
       CAST(len(regexp_extract_all(s.t, '[^\s\x{0B}\x{85}\p{Z}]+')) AS BIGINT) AS word_count,
       CAST(len(regexp_extract_all(s.t, '[.!?][^.!?]')) AS BIGINT) AS eos_count,
       CAST(len(list_distinct(string_split(lower(replace(s.t, 'İ', 'i̇')), ' '))) AS DOUBLE) / len(string_split(lower(replace(s.t, 'İ', 'i̇')), ' ')) AS lexical_diversity
FROM s JOIN ns USING (doc_id)
