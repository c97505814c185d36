-- Words whose total over all corpora is at least a thousandth of all counted words (exact).
WITH totals AS (SELECT word, sum(word_count) AS t FROM word_counts GROUP BY word)
SELECT word, CAST(t AS BIGINT) AS est_total
FROM totals
WHERE t >= 0.001 * (SELECT sum(word_count) FROM word_counts)
