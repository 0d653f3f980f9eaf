WITH {{documents}},
counts AS (SELECT label, word, count(*) AS n FROM clean_tokens WHERE label IS NOT NULL GROUP BY label, word),
totals AS (SELECT label, sum(n) AS total FROM counts GROUP BY label),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
nd AS (SELECT count(*) AS n_docs FROM totals)
SELECT c.label, c.word, c.n, (c.n / t.total) * ln(nd.n_docs / f.df) AS tf_idf
FROM counts c JOIN totals t USING (label) JOIN dfs f USING (word) CROSS JOIN nd
