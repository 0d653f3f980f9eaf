classes AS (SELECT * FROM (VALUES ('negative'), ('neutral'), ('positive')) AS t(c)),
preds AS (
  SELECT 'weighted' AS method, post_id, predicted FROM weighted
  UNION ALL
  SELECT 'polarity', post_id,
    CASE WHEN positive > negative THEN 'positive' WHEN positive < negative THEN 'negative' ELSE 'neutral' END
  FROM polarity
  UNION ALL
  SELECT 'emotion', post_id,
    CASE WHEN positive > negative THEN 'positive' WHEN positive < negative THEN 'negative' ELSE 'neutral' END
  FROM emotion
),
pairs AS (
  SELECT p.method, p.predicted, g.label AS actual
  FROM preds p JOIN sentiment_gold g ON p.post_id = g.post_id
  WHERE g.label IS NOT NULL
),
methods AS (SELECT * FROM (VALUES ('weighted'), ('polarity'), ('emotion')) AS t(method))
