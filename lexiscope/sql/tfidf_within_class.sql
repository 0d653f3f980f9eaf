WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{labelled_kept}}, {{tfidf_within}}
SELECT post_id, label, word, n, tf, idf, tf_idf FROM within
