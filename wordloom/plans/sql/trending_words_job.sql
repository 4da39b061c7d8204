WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
uses AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[.,]\p{N})*|_)+')) AS word FROM cur WHERE created_at IS NOT NULL
),
counts AS (SELECT week, word, CAST(count(*) AS BIGINT) AS n FROM uses GROUP BY week, word),
sizes AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY word) - n AS DOUBLE) AS m,
    CAST(sum(n) OVER (PARTITION BY week) AS DOUBLE) AS week_size, CAST(sum(n) OVER () AS DOUBLE) AS total
  FROM counts
),
expected AS (SELECT *, (n + m) * week_size / total AS expected FROM sizes)
SELECT week, word, n, expected,
  CASE WHEN n < expected THEN -1 ELSE 1 END
    * 2 * (n * ln(n / expected) + CASE WHEN m = 0 THEN 0 ELSE m * ln(m / (n + m - expected)) END) AS keyness
FROM expected
