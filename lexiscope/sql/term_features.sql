WITH {{documents}},
counts AS (SELECT doc_id, label, word, count(*) AS n FROM clean_tokens GROUP BY doc_id, label, word),
totals AS (SELECT doc_id, sum(n) AS total FROM counts GROUP BY doc_id),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
nd AS (SELECT count(*) AS n_docs FROM totals)
SELECT c.doc_id, c.label, c.word, (c.n / t.total) * ln(nd.n_docs / f.df) AS tf_idf
FROM counts c JOIN totals t USING (doc_id) JOIN dfs f USING (word) CROSS JOIN nd
