WITH {{current_posts}}, {{post_tokens}},
uses AS (
  SELECT k.post_id, k.word, w.score,
    coalesce(b.word IN ('no', 'not', 'never', 'without') OR b.word LIKE '%n''t' OR b.word LIKE '%n’t', false) AS negated
  FROM kept k JOIN word_weights w ON k.word = w.word
  LEFT JOIN post_tokens b ON b.post_id = k.post_id AND b.pos = k.pos - 1
)
SELECT word, score, count(*) AS n_uses, count(*) FILTER (WHERE negated) AS n_negated,
  count(DISTINCT post_id) FILTER (WHERE negated) AS n_posts, score * count(*) FILTER (WHERE negated) AS misread
FROM uses GROUP BY word, score HAVING count(*) FILTER (WHERE negated) > 0
