WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{weighted}}, {{polarity}}, {{methods}},
m AS (
  SELECT me.method, c.c AS label,
    (SELECT count(*) FROM pairs q WHERE q.method = me.method AND q.predicted = c.c AND q.actual = c.c) AS tp,
    (SELECT count(*) FROM pairs q WHERE q.method = me.method AND q.predicted = c.c) AS n_predicted,
    (SELECT count(*) FROM pairs q WHERE q.method = me.method AND q.actual = c.c) AS n_actual
  FROM methods me CROSS JOIN classes c
),
r AS (
  SELECT *, CASE WHEN n_predicted > 0 THEN tp / n_predicted END AS precision,
            CASE WHEN n_actual > 0 THEN tp / n_actual END AS recall
  FROM m
)
SELECT method, label, tp, n_predicted, n_actual, precision, recall,
  CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
       WHEN precision + recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
