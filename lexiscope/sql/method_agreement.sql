WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{weighted}}, {{polarity}},
preds AS (
  SELECT w.post_id, w.predicted AS pw,
    CASE WHEN p.positive > p.negative THEN 'positive' WHEN p.positive < p.negative THEN 'negative' ELSE 'neutral' END AS pp,
    CASE WHEN e.positive > e.negative THEN 'positive' WHEN e.positive < e.negative THEN 'negative' ELSE 'neutral' END AS pe
  FROM weighted w JOIN polarity p ON w.post_id = p.post_id JOIN emotion e ON w.post_id = e.post_id
)
SELECT g.label, count(*) AS n_posts,
  count(*) FILTER (WHERE pw = pp AND pp = pe) AS n_all_agree,
  count(*) FILTER (WHERE pw = g.label AND pp = g.label AND pe = g.label) AS n_all_correct,
  count(*) FILTER (WHERE pw <> g.label AND pp <> g.label AND pe <> g.label) AS n_none_correct,
  count(*) FILTER (WHERE pw = g.label) AS n_weighted_correct,
  count(*) FILTER (WHERE pp = g.label) AS n_polarity_correct,
  count(*) FILTER (WHERE pe = g.label) AS n_emotion_correct
FROM preds JOIN sentiment_gold g ON preds.post_id = g.post_id
WHERE g.label IS NOT NULL
GROUP BY g.label
