tfidf_doc AS (
  SELECT c.post_id, c.word, c.n, c.n / t.total AS tf,
    ln((SELECT count(*) FROM post_totals) / f.df) AS idf
  FROM counts c JOIN post_totals t ON c.post_id = t.post_id
  JOIN (SELECT word, count(*) AS df FROM counts GROUP BY word) f ON c.word = f.word
)
