WITH {{current_posts}}, {{post_tokens}}, {{polarity}}
SELECT post_id, positive, negative, positive - negative AS score,
  CASE WHEN positive > negative THEN 'positive' WHEN positive < negative THEN 'negative' ELSE 'neutral' END AS predicted
FROM emotion
