WITH {{documents}}
SELECT min(doc_id) AS first_doc_id, count(*) AS n_rows, count(DISTINCT label) AS n_labels
FROM documents WHERE text IS NOT NULL
GROUP BY text HAVING count(*) >= 2
