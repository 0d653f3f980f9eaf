WITH {{current_posts}}, {{post_tokens}}, {{weighted}}
SELECT post_id, score, predicted FROM weighted
