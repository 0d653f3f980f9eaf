WITH {{current_posts}}, {{post_tokens}}, {{post_counts}}
SELECT post_id, word, n / (SELECT sum(n) FROM counts) AS probability FROM counts
