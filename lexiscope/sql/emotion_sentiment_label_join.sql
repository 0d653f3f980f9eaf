WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{polarity}},
c AS (
  SELECT k.post_id, count(*) FILTER (WHERE l.category = 'positive') AS pos,
         count(*) FILTER (WHERE l.category = 'negative') AS neg
  FROM kept k
  JOIN sentiment_gold g ON k.post_id = g.post_id
  JOIN emo_lex l ON k.word = l.word AND l.category = g.label
  GROUP BY k.post_id
)
SELECT p.post_id, CAST(coalesce(pos, 0) AS BIGINT) AS positive, CAST(coalesce(neg, 0) AS BIGINT) AS negative,
  CAST(coalesce(pos, 0) - coalesce(neg, 0) AS BIGINT) AS score,
  CASE WHEN coalesce(pos, 0) > coalesce(neg, 0) THEN 'positive'
       WHEN coalesce(pos, 0) < coalesce(neg, 0) THEN 'negative' ELSE 'neutral' END AS predicted
FROM current_posts p LEFT JOIN c ON p.post_id = c.post_id
