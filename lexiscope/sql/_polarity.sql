pol_lex AS (SELECT DISTINCT word, category FROM word_polarity WHERE word IS NOT NULL AND category IS NOT NULL),
emo_lex AS (
  SELECT DISTINCT word, category FROM word_emotions
  WHERE word IS NOT NULL AND category IN ('positive', 'negative')
),
polarity AS (
  SELECT p.post_id,
         CAST(coalesce(c.pos, 0) AS BIGINT) AS positive, CAST(coalesce(c.neg, 0) AS BIGINT) AS negative
  FROM current_posts p LEFT JOIN (
    SELECT k.post_id, count(*) FILTER (WHERE l.category = 'positive') AS pos,
           count(*) FILTER (WHERE l.category = 'negative') AS neg
    FROM kept k JOIN pol_lex l ON k.word = l.word GROUP BY k.post_id
  ) c ON p.post_id = c.post_id
),
emotion AS (
  SELECT p.post_id,
         CAST(coalesce(c.pos, 0) AS BIGINT) AS positive, CAST(coalesce(c.neg, 0) AS BIGINT) AS negative
  FROM current_posts p LEFT JOIN (
    SELECT k.post_id, count(*) FILTER (WHERE l.category = 'positive') AS pos,
           count(*) FILTER (WHERE l.category = 'negative') AS neg
    FROM kept k JOIN emo_lex l ON k.word = l.word GROUP BY k.post_id
  ) c ON p.post_id = c.post_id
)
