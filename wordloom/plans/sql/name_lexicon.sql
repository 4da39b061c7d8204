WITH names AS (
  SELECT lower(replace(name, 'İ', 'i̇')) AS name,
         CASE WHEN bool_or(kind = 'first') THEN '[FIRST_NAME]' ELSE '[LAST_NAME]' END AS type
  FROM person_names GROUP BY 1
)
SELECT name, type FROM names
