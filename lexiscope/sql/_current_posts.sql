current_posts AS (
  SELECT post_id, version, author_id, created_at, edited_at, lang, source_app, body
  FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY version DESC) AS rn
    FROM posts
    WHERE post_id IS NOT NULL AND version IS NOT NULL AND created_at IS NOT NULL
  )
  WHERE rn = 1 AND NOT is_deleted
)
