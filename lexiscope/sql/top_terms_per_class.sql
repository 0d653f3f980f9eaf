WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{labelled_kept}},
c AS (SELECT label, word, count(*) AS n FROM labelled_kept GROUP BY label, word),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c)
SELECT label, rank, word, n FROM r WHERE rank <= 20
