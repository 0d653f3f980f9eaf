WITH {{current_posts}}
SELECT post_id, regexp_replace(body, '[!-&(-/:-@\[-`{-~]', '', 'g') AS body_out FROM current_posts
