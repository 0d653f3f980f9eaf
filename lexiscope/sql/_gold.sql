gold AS (
  SELECT post_id, task, label, labeled_at, n_annotations
  FROM (
    SELECT post_id, task, norm AS label, labeled_at,
           count(*) OVER (PARTITION BY post_id, task) AS n_annotations,
           row_number() OVER (PARTITION BY post_id, task ORDER BY labeled_at DESC, norm DESC NULLS LAST) AS rn
    FROM (
      SELECT DISTINCT post_id, task, label, annotator, labeled_at,
        CASE
          WHEN task = 'sentiment'
               AND lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('negative', 'neutral', 'positive')
            THEN lower(regexp_replace(label, '^\s+|\s+$', '', 'g'))
          WHEN task = 'moderation'
               AND lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('regular', 'offensive', 'hateful')
            THEN lower(regexp_replace(label, '^\s+|\s+$', '', 'g'))
        END AS norm
      FROM post_labels
    )
  )
  WHERE rn = 1
),
sentiment_gold AS (SELECT post_id, label FROM gold WHERE task = 'sentiment')
