WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{labelled_kept}}
SELECT label, word, count(*) AS n FROM labelled_kept GROUP BY label, word
