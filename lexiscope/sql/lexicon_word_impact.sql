WITH {{current_posts}}, {{post_tokens}}, {{gold}},
per_post AS (
  SELECT k.word, k.post_id, count(*) AS n, any_value(w.score) AS score, any_value(g.label) AS label
  FROM kept k JOIN word_weights w ON k.word = w.word JOIN sentiment_gold g ON k.post_id = g.post_id
  WHERE g.label IS NOT NULL
  GROUP BY k.word, k.post_id
),
agg AS (
  SELECT word, any_value(score) AS score, sum(n) AS occurrences, count(*) AS n_posts,
    count(*) FILTER (WHERE (score > 0 AND label = 'positive') OR (score < 0 AND label = 'negative')) AS n_agree,
    count(*) FILTER (WHERE (score > 0 AND label = 'negative') OR (score < 0 AND label = 'positive')) AS n_disagree
  FROM per_post GROUP BY word
)
SELECT word, CAST(score AS INTEGER) AS score, CAST(occurrences AS BIGINT) AS occurrences, n_posts, n_agree, n_disagree,
  CASE WHEN n_agree + n_disagree > 0 THEN n_agree / (n_agree + n_disagree) END AS agreement
FROM agg
