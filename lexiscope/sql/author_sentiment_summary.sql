WITH {{current_posts}}, {{post_tokens}}, {{weighted}}
SELECT p.author_id, count(*) AS n_posts,
  count(*) FILTER (WHERE w.predicted = 'positive') AS n_positive,
  count(*) FILTER (WHERE w.predicted = 'neutral') AS n_neutral,
  count(*) FILTER (WHERE w.predicted = 'negative') AS n_negative,
  CAST(sum(w.score) AS BIGINT) AS total_score,
  sum(w.score) / count(*) AS mean_score
FROM current_posts p JOIN weighted w ON p.post_id = w.post_id
GROUP BY p.author_id
