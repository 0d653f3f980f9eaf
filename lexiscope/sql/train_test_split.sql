WITH {{current_posts}}, {{gold}}
SELECT p.post_id, g.label,
  CASE WHEN CAST('0x' || substr(md5('2:' || CAST(p.post_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 < 70
       THEN 'train' ELSE 'test' END AS split
FROM current_posts p JOIN sentiment_gold g ON p.post_id = g.post_id
WHERE g.label IS NOT NULL
