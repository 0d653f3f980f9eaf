WITH {{gold}},
given AS (
  SELECT DISTINCT post_id, task, annotator, labeled_at,
    CASE WHEN (task = 'sentiment' AND norm IN ('negative', 'neutral', 'positive'))
           OR (task = 'moderation' AND norm IN ('regular', 'offensive', 'hateful')) THEN norm END AS norm
  FROM (SELECT *, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS norm FROM post_labels)
),
compared AS (
  SELECT v.annotator, v.task, v.norm = g.label AS matches,
    EXISTS (SELECT 1 FROM given o WHERE o.post_id = v.post_id AND o.task = v.task AND o.norm IS NOT NULL AND o.annotator <> v.annotator) AS shared
  FROM given v JOIN gold g ON v.post_id = g.post_id AND v.task = g.task
  WHERE v.norm IS NOT NULL AND g.label IS NOT NULL
)
SELECT a.annotator, a.task, count(c.task) AS n_labels, count(*) FILTER (WHERE c.matches) AS n_matching,
  count(*) FILTER (WHERE c.matches) / nullif(count(c.task), 0)::DOUBLE AS agreement,
  count(*) FILTER (WHERE c.shared) AS n_shared,
  count(*) FILTER (WHERE c.shared AND c.matches) / nullif(count(*) FILTER (WHERE c.shared), 0)::DOUBLE AS shared_agreement
FROM (SELECT DISTINCT annotator, task FROM post_labels) a
LEFT JOIN compared c ON a.annotator = c.annotator AND a.task = c.task
GROUP BY a.annotator, a.task
