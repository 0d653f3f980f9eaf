documents AS (
  SELECT CAST(row_number() OVER (ORDER BY export_file, line_no) AS BIGINT) AS doc_id,
         CASE WHEN lower(regexp_replace(speech, '^\s+|\s+$', '', 'g')) IN ('regular', 'offensive', 'hateful')
              THEN lower(regexp_replace(speech, '^\s+|\s+$', '', 'g')) END AS label,
         tweet_text AS text
  FROM speech_export
),
doc_tokens AS (
  SELECT doc_id, label, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos
  FROM (
    SELECT doc_id, label,
      regexp_extract_all(lower(
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
          '(^|[^@\w])@(\w{1,15})\b', '', 'g'),
          '\s?(f|ht)tps?://[^.]*[.|/]\S*', '', 'g'),
          '[0-9]+', '', 'g'),
          '[!-&(-/:-@\[-`{-~]', '', 'g')),
        '[\p{L}\p{M}\p{N}_]+(?:[''\x{2019}.][\p{L}\p{M}\p{N}_]+)*') AS toks
    FROM documents
  )
),
doc_stop AS (SELECT DISTINCT word FROM stop_list WHERE word IS NOT NULL),
doc_kept AS (
  SELECT doc_id, label, word FROM doc_tokens WHERE word NOT IN (SELECT word FROM doc_stop)
),
clean_tokens AS (
  SELECT doc_id, label, word FROM doc_kept
  UNION ALL
  SELECT d.doc_id, d.label, 'the' AS word
  FROM documents d
  WHERE d.doc_id NOT IN (SELECT doc_id FROM doc_kept)
),
doc_words AS (
  SELECT c.doc_id, c.word, count(*) AS n,
         CAST(coalesce(w.score, 0) AS INTEGER) AS score,
         CASE WHEN coalesce(w.score, 0) >= 0 THEN 'positive' ELSE 'negative' END AS polarity
  FROM clean_tokens c LEFT JOIN word_weights w ON c.word = w.word
  GROUP BY c.doc_id, c.word, w.score
)
