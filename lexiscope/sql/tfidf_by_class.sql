WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{labelled_kept}},
c AS (SELECT label, word, count(*) AS n FROM labelled_kept GROUP BY label, word),
t AS (SELECT label, sum(n) AS total FROM c GROUP BY label),
f AS (SELECT word, count(*) AS df FROM c GROUP BY word)
SELECT c.label, c.word, c.n, c.n / t.total AS tf, ln((SELECT count(*) FROM t) / f.df) AS idf,
  (c.n / t.total) * ln((SELECT count(*) FROM t) / f.df) AS tf_idf
FROM c JOIN t ON c.label = t.label JOIN f ON c.word = f.word
