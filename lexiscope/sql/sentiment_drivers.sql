WITH {{current_posts}}, {{post_tokens}},
dated AS (SELECT post_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week FROM current_posts),
weeks AS (SELECT week, count(*) AS n, lag(week) OVER (ORDER BY week) AS earlier FROM dated GROUP BY week),
parts AS (
  SELECT d.week, k.word, sum(w.score) / max(s.n)::DOUBLE AS value
  FROM kept k JOIN word_weights w ON k.word = w.word JOIN dated d ON k.post_id = d.post_id JOIN weeks s ON d.week = s.week
  GROUP BY d.week, k.word
),
pairs AS (
  SELECT w.week, w.earlier, p.word FROM weeks w JOIN parts p ON p.week = w.week WHERE w.earlier IS NOT NULL
  UNION
  SELECT w.week, w.earlier, p.word FROM weeks w JOIN parts p ON p.week = w.earlier
)
SELECT x.week, x.word, coalesce(a.value, 0) AS contribution, coalesce(b.value, 0) AS previous,
  coalesce(a.value, 0) - coalesce(b.value, 0) AS change
FROM pairs x LEFT JOIN parts a ON a.week = x.week AND a.word = x.word LEFT JOIN parts b ON b.week = x.earlier AND b.word = x.word
