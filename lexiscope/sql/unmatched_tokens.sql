WITH {{current_posts}}, {{post_tokens}}
SELECT word, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts
FROM kept WHERE word NOT IN (SELECT word FROM word_weights WHERE word IS NOT NULL)
GROUP BY word
