WITH {{current_posts}}, {{post_tokens}}
SELECT word, count(*) AS total, count(DISTINCT post_id) AS df FROM kept GROUP BY word
