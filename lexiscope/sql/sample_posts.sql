WITH {{current_posts}}
SELECT post_id, md5('sample:' || CAST(post_id AS VARCHAR)) AS h FROM current_posts ORDER BY h LIMIT 100
