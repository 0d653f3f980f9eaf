WITH {{current_posts}}, {{post_tokens}}, {{post_counts}}, {{tfidf_doc}}
SELECT post_id, word, n, tf, idf, tf * idf AS tf_idf FROM tfidf_doc
