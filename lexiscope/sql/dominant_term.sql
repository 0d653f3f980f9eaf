WITH {{current_posts}}, {{post_tokens}}, {{post_counts}},
s AS (
  SELECT c.post_id, c.word, c.n, CAST(coalesce(w.score, 0) AS INTEGER) AS score,
    CASE WHEN coalesce(w.score, 0) >= 0 THEN 'positive' ELSE 'negative' END AS polarity
  FROM counts c LEFT JOIN word_weights w ON c.word = w.word
),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY n DESC, polarity, score, word) AS rk FROM s)
SELECT post_id, word, n, score, polarity FROM r WHERE rk = 1
