-- Total count per corpus and word.
SELECT corpus, word, CAST(sum(word_count) AS BIGINT) AS total_count
FROM word_counts
GROUP BY corpus, word
