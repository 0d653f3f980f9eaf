weighted AS (
  SELECT p.post_id,
         CAST(coalesce(s.score, 0) AS BIGINT) AS score,
         CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
              WHEN coalesce(s.score, 0) < 0 THEN 'negative'
              ELSE 'neutral' END AS predicted
  FROM current_posts p
  LEFT JOIN (
    SELECT k.post_id, sum(w.score) AS score
    FROM kept k JOIN word_weights w ON k.word = w.word
    GROUP BY k.post_id
  ) s ON p.post_id = s.post_id
)
