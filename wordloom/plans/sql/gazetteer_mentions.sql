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
s AS (SELECT doc_id, string_agg(word, ' ' ORDER BY pos) AS s FROM toks GROUP BY doc_id),
c AS (SELECT country, iso_alpha, iso_num, lower(replace(country, 'İ', 'i̇')) AS name FROM countries),
m AS (SELECT c.country, c.iso_alpha, c.iso_num,
             CAST(sum((length(s.s) - length(replace(s.s, c.name, ''))) // length(c.name)) AS BIGINT) AS times_mentioned
      FROM c, s WHERE length(c.name) > 0 GROUP BY c.country, c.iso_alpha, c.iso_num)
SELECT * FROM m WHERE times_mentioned > 0
