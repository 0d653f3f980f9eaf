WITH {{current_posts}}
SELECT post_id, regexp_replace(body, '[0-9]+', '', 'g') AS body_out FROM current_posts
