WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{weighted}}, {{weighted_pairs}}
SELECT predicted, actual, n FROM cells
