WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
tr AS (
  SELECT post_id AS doc_id, regexp_replace(replace(text, chr(13) || chr(10), chr(10)), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t
  FROM cur WHERE text IS NOT NULL AND regexp_matches(text, '[^\s\x{0B}\x{85}\p{Z}]')
),
par AS (
  SELECT doc_id, unnest(p) AS para, generate_subscripts(p, 1) AS paragraph_id
  FROM (SELECT doc_id, regexp_split_to_array(t, '(?:\r\n|[\n\r\x{0B}\f\x{85}\x{2028}\x{2029}])[\t \x{A0}\x{1680}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*(?:\r\n|[\n\r\x{0B}\f\x{85}\x{2028}\x{2029}])[\s\x{0B}\x{85}\p{Z}]*') AS p FROM tr)
),
sen AS (
  SELECT doc_id, paragraph_id, unnest(s) AS raw, generate_subscripts(s, 1) AS k
  FROM (SELECT doc_id, paragraph_id,
               string_split(regexp_replace(para, '([.!?])[\s\x{0B}\x{85}\p{Z}]+', '\1' || chr(1), 'g'), chr(1)) AS s
        FROM par)
),
sq AS (SELECT doc_id, paragraph_id, k, trim(regexp_replace(raw, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), ' ') AS sentence FROM sen)
SELECT doc_id, CAST(paragraph_id AS INTEGER) AS paragraph_id,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY paragraph_id, k) AS INTEGER) AS sentence_id, sentence
FROM sq WHERE sentence <> ''
