WITH {{current_posts}}, {{post_tokens}}
SELECT k.post_id, k.pos, k.word, w.score FROM kept k JOIN word_weights w ON k.word = w.word
