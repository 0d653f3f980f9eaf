counts AS (SELECT post_id, word, count(*) AS n FROM kept GROUP BY post_id, word),
post_totals AS (SELECT post_id, sum(n) AS total FROM counts GROUP BY post_id)
