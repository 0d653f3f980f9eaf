WITH {{current_posts}}
SELECT post_id, regexp_replace(body, '\s?(f|ht)tps?://[^.]*[.|/]\S*', '', 'g') AS body_out FROM current_posts
