WITH {{current_posts}}, {{post_tokens}}
SELECT p.post_id, count(k.word) AS total, count(DISTINCT k.word) AS distinct_words
FROM current_posts p LEFT JOIN kept k ON p.post_id = k.post_id
GROUP BY p.post_id
