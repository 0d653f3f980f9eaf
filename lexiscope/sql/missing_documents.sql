WITH {{current_posts}}, {{post_tokens}}
SELECT p.post_id,
  CASE WHEN p.body IS NULL THEN 'null_body'
       WHEN p.post_id NOT IN (SELECT post_id FROM post_tokens) THEN 'no_tokens'
       ELSE 'only_stopwords' END AS reason
FROM current_posts p
WHERE p.post_id NOT IN (SELECT post_id FROM kept)
