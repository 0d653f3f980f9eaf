WITH {{current_posts}}, {{post_tokens}}, {{gold}}
SELECT k.post_id, k.word, g.label, count(*) AS n
FROM kept k LEFT JOIN sentiment_gold g ON k.post_id = g.post_id
GROUP BY k.post_id, k.word, g.label
