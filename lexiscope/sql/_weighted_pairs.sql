classes AS (SELECT * FROM (VALUES ('negative'), ('neutral'), ('positive')) AS t(c)),
pairs AS (
  SELECT w.predicted, g.label AS actual
  FROM weighted w JOIN sentiment_gold g ON w.post_id = g.post_id
  WHERE g.label IS NOT NULL
),
cells AS (
  SELECT p.c AS predicted, a.c AS actual,
    (SELECT count(*) FROM pairs q WHERE q.predicted = p.c AND q.actual = a.c) AS n
  FROM classes p CROSS JOIN classes a
)
