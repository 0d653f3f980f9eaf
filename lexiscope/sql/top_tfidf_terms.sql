WITH {{current_posts}}, {{post_tokens}}, {{post_counts}}, {{tfidf_doc}},
r AS (
  SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY tf * idf DESC, word) AS INTEGER) AS rank,
    word, tf * idf AS tf_idf
  FROM tfidf_doc
)
SELECT post_id, rank, word, tf_idf FROM r WHERE rank <= 5
