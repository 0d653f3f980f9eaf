WITH {{current_posts}}, {{post_tokens}}, {{weighted}}
SELECT CASE WHEN grouping(p.lang) = 1 THEN 'ALL' ELSE p.lang END AS lang,
  CASE WHEN grouping(p.source_app) = 1 THEN 'ALL' ELSE p.source_app END AS source_app,
  count(*) AS n_posts,
  count(*) FILTER (WHERE w.predicted = 'positive') AS n_positive,
  count(*) FILTER (WHERE w.predicted = 'neutral') AS n_neutral,
  count(*) FILTER (WHERE w.predicted = 'negative') AS n_negative,
  avg(w.score) AS mean_score
FROM current_posts p JOIN weighted w ON p.post_id = w.post_id
GROUP BY CUBE (p.lang, p.source_app)
