WITH counted AS (SELECT corpus, word, word_count AS n FROM word_counts WHERE word_count >= 0),
sums AS (
    SELECT corpus, word, sum(n) AS a, (SELECT sum(n) FROM counted o WHERE o.word = p.word) - sum(n) AS b,
        (SELECT sum(n) FROM counted o WHERE o.corpus = p.corpus) AS c, (SELECT sum(n) FROM counted) AS whole
    FROM counted p GROUP BY corpus, word
), scored AS (
    SELECT *, 2 * (a * ln(a / (c * (a + b) / whole)) + CASE WHEN b > 0 THEN b * ln(b / ((whole - c) * (a + b) / whole)) ELSE 0 END) AS score
    FROM sums WHERE a * (whole - c) > b * c
)
SELECT corpus, word, (row_number() OVER (PARTITION BY corpus ORDER BY round(score, 9) DESC, word))::INTEGER AS rank,
    a::BIGINT AS count, b::BIGINT AS other_count, score
FROM scored QUALIFY rank <= 20
