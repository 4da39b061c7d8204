SELECT document, term, CAST(count AS DOUBLE) AS count FROM news_counts WHERE count IS NOT NULL AND count <> 0
