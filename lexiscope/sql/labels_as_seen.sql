WITH {{current_posts}}, {{gold}},
versions AS (
  SELECT DISTINCT post_id, version, body, coalesce(edited_at, created_at) AS made_at
  FROM posts WHERE NOT is_deleted AND version IS NOT NULL AND created_at IS NOT NULL
),
seen AS (
  SELECT * FROM (
    SELECT g.post_id, g.task, v.version, v.body, row_number() OVER (PARTITION BY g.post_id, g.task ORDER BY v.version DESC) AS rn
    FROM gold g JOIN versions v ON g.post_id = v.post_id AND v.made_at <= g.labeled_at
  ) WHERE rn = 1
)
SELECT g.post_id, g.task, g.label, s.version, s.body,
  CASE WHEN s.version IS NULL THEN 'unknown' WHEN c.post_id IS NULL THEN 'deleted'
       WHEN c.body IS DISTINCT FROM s.body THEN 'edited' ELSE 'same' END AS status
FROM gold g LEFT JOIN seen s ON g.post_id = s.post_id AND g.task = s.task LEFT JOIN current_posts c ON g.post_id = c.post_id
WHERE g.label IS NOT NULL
