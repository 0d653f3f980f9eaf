WITH {{current_posts}}, {{post_tokens}}, {{weighted}}
SELECT CAST((p.created_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS n_posts,
  count(*) FILTER (WHERE w.predicted = 'positive') AS n_positive,
  count(*) FILTER (WHERE w.predicted = 'neutral') AS n_neutral,
  count(*) FILTER (WHERE w.predicted = 'negative') AS n_negative,
  avg(w.score) AS mean_score
FROM current_posts p JOIN weighted w ON p.post_id = w.post_id
GROUP BY 1
