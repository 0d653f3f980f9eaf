WITH {{documents}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, polarity, score, word) AS rk
  FROM doc_words
),
first_doc AS (SELECT rk, score FROM ranked WHERE doc_id = (SELECT min(doc_id) FROM ranked)),
p AS (SELECT rk FROM first_doc WHERE score > 0),
m AS (SELECT rk FROM first_doc WHERE score < 0),
per_doc AS (
  SELECT doc_id, count(*) AS rows_,
         sum(CASE WHEN rk IN (SELECT rk FROM p) THEN score ELSE 0 END) AS p_sum,
         sum(CASE WHEN rk IN (SELECT rk FROM m) THEN score ELSE 0 END) AS m_sum
  FROM ranked GROUP BY doc_id
)
SELECT doc_id,
  CAST(CASE WHEN (SELECT max(rk) FROM p) IS NULL THEN 0
            WHEN (SELECT max(rk) FROM p) > rows_ THEN NULL
            ELSE p_sum END AS BIGINT) AS positive,
  CAST(CASE WHEN (SELECT max(rk) FROM m) IS NULL OR (SELECT max(rk) FROM m) > rows_ THEN 0
            ELSE m_sum END AS BIGINT) AS negative
FROM per_doc
