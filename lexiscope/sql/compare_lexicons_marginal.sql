WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{weighted}}, {{polarity}}, {{methods}},
ord AS (SELECT * FROM (VALUES ('positive', 1), ('neutral', 2), ('negative', 3)) AS t(c, o)),
pred_totals AS (
  SELECT me.method, ord.c, ord.o,
    (SELECT count(*) FROM pairs q WHERE q.method = me.method AND q.predicted = ord.c) AS n
  FROM methods me CROSS JOIN ord
),
act_totals AS (
  SELECT me.method, ord.c, ord.o,
    (SELECT count(*) FROM pairs q WHERE q.method = me.method AND q.actual = ord.c) AS n
  FROM methods me CROSS JOIN ord
),
pi AS (SELECT method, c, sum(n) OVER (PARTITION BY method ORDER BY o) - n AS lo,
              sum(n) OVER (PARTITION BY method ORDER BY o) AS hi FROM pred_totals),
ai AS (SELECT method, c, sum(n) OVER (PARTITION BY method ORDER BY o) - n AS lo,
              sum(n) OVER (PARTITION BY method ORDER BY o) AS hi FROM act_totals)
SELECT pi.method, pi.c AS predicted, ai.c AS actual,
  CAST(greatest(0, least(pi.hi, ai.hi) - greatest(pi.lo, ai.lo)) AS BIGINT) AS n
FROM pi JOIN ai ON pi.method = ai.method
