labelled_kept AS (
  SELECT k.post_id, g.label, k.word FROM kept k JOIN sentiment_gold g ON k.post_id = g.post_id
  WHERE g.label IS NOT NULL
)
