WITH {{current_posts}}, {{gold}}
SELECT t.task, g.label, count(*) AS n_posts
FROM current_posts p
CROSS JOIN (VALUES ('sentiment'), ('moderation')) AS t(task)
LEFT JOIN gold g ON g.post_id = p.post_id AND g.task = t.task
GROUP BY t.task, g.label
