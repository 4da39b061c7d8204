SELECT word, lexicon FROM stop_words UNION ALL SELECT 'coronavirus', 'custom' UNION ALL SELECT 'covid', 'custom'
