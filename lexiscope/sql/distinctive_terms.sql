WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{labelled_kept}}, {{tfidf_within}}
SELECT post_id, label, word, tf_idf FROM within WHERE tf_idf >= 0.7
