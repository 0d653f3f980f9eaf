WITH {{current_posts}}
SELECT post_id, regexp_replace(body, '(^|[^@\w])@(\w{1,15})\b', '', 'g') AS body_out FROM current_posts
