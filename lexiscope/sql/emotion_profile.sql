WITH {{current_posts}}, {{post_tokens}},
lex AS (SELECT DISTINCT word, category FROM word_emotions WHERE word IS NOT NULL AND category IS NOT NULL),
m AS (SELECT k.post_id, l.category FROM kept k JOIN lex l ON k.word = l.word)
SELECT p.post_id,
  count(m.category) FILTER (WHERE m.category = 'anger') AS anger,
  count(m.category) FILTER (WHERE m.category = 'anticipation') AS anticipation,
  count(m.category) FILTER (WHERE m.category = 'disgust') AS disgust,
  count(m.category) FILTER (WHERE m.category = 'fear') AS fear,
  count(m.category) FILTER (WHERE m.category = 'joy') AS joy,
  count(m.category) FILTER (WHERE m.category = 'negative') AS negative,
  count(m.category) FILTER (WHERE m.category = 'positive') AS positive,
  count(m.category) FILTER (WHERE m.category = 'sadness') AS sadness,
  count(m.category) FILTER (WHERE m.category = 'surprise') AS surprise,
  count(m.category) FILTER (WHERE m.category = 'trust') AS trust
FROM current_posts p LEFT JOIN m ON p.post_id = m.post_id
GROUP BY p.post_id
