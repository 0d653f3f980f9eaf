WITH rows AS (SELECT DISTINCT * FROM posts),
d AS (
  SELECT CAST((ingested_at AT TIME ZONE 'UTC') AS DATE) AS day,
         (epoch_us(ingested_at) - epoch_us(coalesce(edited_at, created_at))) / 1000000.0 AS delay
  FROM rows
)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_s
FROM d GROUP BY day
