WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{weighted}}, {{weighted_pairs}},
tot AS (SELECT sum(n) AS n, sum(n) FILTER (WHERE predicted = actual) AS diag FROM cells),
pm AS (SELECT predicted AS c, sum(n) AS n FROM cells GROUP BY predicted),
am AS (SELECT actual AS c, sum(n) AS n FROM cells GROUP BY actual),
pe AS (SELECT sum(pm.n * am.n) / ((SELECT n FROM tot) * (SELECT n FROM tot)) AS pe FROM pm JOIN am USING (c))
SELECT CAST(tot.n AS BIGINT) AS n,
  CASE WHEN tot.n > 0 THEN tot.diag / tot.n END AS accuracy,
  CASE WHEN tot.n > 0 THEN (SELECT max(n) FROM am) / tot.n END AS nir,
  CASE WHEN pe.pe <> 1 THEN (tot.diag / tot.n - pe.pe) / (1 - pe.pe) END AS kappa
FROM tot CROSS JOIN pe
