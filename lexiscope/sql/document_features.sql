WITH {{documents}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, polarity, score, word) AS rk,
         sum(n) OVER (PARTITION BY doc_id) AS total
  FROM doc_words
)
SELECT r.doc_id, d.label,
       max(CASE WHEN rk = 1 THEN polarity END) AS polarity,
       -sum((n / total) * log2(n / total)) + 0.0 AS entropy,
       CAST(coalesce(sum(score) FILTER (WHERE score > 0), 0) AS BIGINT) AS positive,
       CAST(coalesce(sum(score) FILTER (WHERE score < 0), 0) AS BIGINT) AS negative
FROM ranked r JOIN documents d ON r.doc_id = d.doc_id
GROUP BY r.doc_id, d.label
