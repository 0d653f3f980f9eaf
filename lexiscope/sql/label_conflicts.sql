WITH {{gold}},
valid AS (
  SELECT DISTINCT post_id, task, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS norm
  FROM post_labels
  WHERE (task = 'sentiment' AND lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('negative', 'neutral', 'positive'))
     OR (task = 'moderation' AND lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('regular', 'offensive', 'hateful'))
)
SELECT v.post_id, v.task, list_sort(list(v.norm)) AS labels, g.label AS chosen
FROM valid v LEFT JOIN gold g ON v.post_id = g.post_id AND v.task = g.task
GROUP BY v.post_id, v.task, g.label
HAVING count(*) >= 2
