WITH v AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM (SELECT DISTINCT term FROM news_counts)),
sz AS (SELECT CAST(count(*) AS INTEGER) AS size FROM v)
SELECT document, size, list(term_id ORDER BY term_id) AS indices, list(CAST(count AS DOUBLE) ORDER BY term_id) AS "values"
FROM news_counts JOIN v USING (term), sz
WHERE count IS NOT NULL AND count <> 0
GROUP BY document, size
