SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, term
FROM (SELECT DISTINCT term FROM news_counts) QUALIFY term_id < 10
