WITH lines AS (
  SELECT line, row_number() OVER () AS line_no FROM word_vectors
), f AS (
  SELECT line_no, string_split(line, ' ') AS parts FROM lines
), valid AS (
  SELECT line_no, parts[1] AS word, list_transform(parts[2:], lambda x: CAST(x AS DOUBLE)) AS v
  FROM f
  WHERE len(parts) = 51
    AND list_bool_and(list_transform(parts[2:], lambda x: regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')))
), vec AS (
  SELECT word, arg_min(v, line_no) AS v FROM valid GROUP BY word
), nz AS (
  SELECT word, v, sqrt(list_dot_product(v, v)) AS nrm FROM vec WHERE sqrt(list_dot_product(v, v)) > 0
)
SELECT word, v AS vector FROM vec
