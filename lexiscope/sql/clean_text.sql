WITH {{current_posts}}
SELECT post_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(body,
    '(^|[^@\w])@(\w{1,15})\b', '', 'g'),
    '\s?(f|ht)tps?://[^.]*[.|/]\S*', '', 'g'),
    '[0-9]+', '', 'g'),
    '[!-&(-/:-@\[-`{-~]', '', 'g') AS clean_body
FROM current_posts
