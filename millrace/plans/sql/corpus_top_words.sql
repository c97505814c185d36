-- The twenty largest corpus and word totals, NULL totals last, ties by corpus then word.
WITH totals AS (
  SELECT corpus, word, CAST(sum(word_count) AS BIGINT) AS total_count FROM word_counts GROUP BY corpus, word
)
SELECT *, CAST(row_number() OVER (ORDER BY total_count DESC NULLS LAST, corpus, word) AS INTEGER) AS rank
FROM totals
ORDER BY total_count DESC NULLS LAST, corpus, word
LIMIT 20
