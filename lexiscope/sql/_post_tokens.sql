post_tokens AS (
  SELECT post_id, CAST(pos AS INTEGER) AS pos, word
  FROM (
    SELECT post_id, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos
    FROM (
      SELECT post_id,
             regexp_extract_all(lower(body), '[\p{L}\p{M}\p{N}_]+(?:[''\x{2019}.][\p{L}\p{M}\p{N}_]+)*') AS toks
      FROM current_posts
      WHERE body IS NOT NULL
    )
  )
),
stop AS (SELECT DISTINCT word FROM stop_list WHERE word IS NOT NULL),
kept AS (SELECT post_id, pos, word FROM post_tokens WHERE word NOT IN (SELECT word FROM stop))
