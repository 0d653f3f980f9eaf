WITH {{current_posts}}, {{post_tokens}}
SELECT post_id, pos, word FROM kept
