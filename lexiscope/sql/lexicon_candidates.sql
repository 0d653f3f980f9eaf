WITH {{current_posts}}, {{post_tokens}}, {{gold}},
chosen AS (SELECT p.post_id, g.label FROM current_posts p JOIN sentiment_gold g ON p.post_id = g.post_id WHERE g.label IN ('positive', 'negative')),
sizes AS (SELECT count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n FROM chosen),
counts AS (
  SELECT k.word, count(*) FILTER (WHERE c.label = 'positive') AS n_positive, count(*) FILTER (WHERE c.label = 'negative') AS n_negative
  FROM (SELECT DISTINCT post_id, word FROM kept) k JOIN chosen c ON k.post_id = c.post_id
  WHERE k.word NOT IN (SELECT word FROM word_weights)
  GROUP BY k.word
)
SELECT word, n_positive, n_negative, log2(((n_positive + 0.5) / (p + 1)) / ((n_negative + 0.5) / (n + 1))) AS lean FROM counts, sizes
