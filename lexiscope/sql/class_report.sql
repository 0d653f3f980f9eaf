WITH {{current_posts}}, {{post_tokens}}, {{gold}}, {{weighted}}, {{weighted_pairs}},
tot AS (SELECT sum(n) AS n FROM cells),
k AS (
  SELECT c.c AS label,
    (SELECT n FROM cells WHERE predicted = c.c AND actual = c.c) AS tp,
    (SELECT sum(n) FROM cells WHERE predicted = c.c AND actual <> c.c) AS fp,
    (SELECT sum(n) FROM cells WHERE predicted <> c.c AND actual = c.c) AS fn,
    (SELECT n FROM tot) AS n
  FROM classes c
),
k2 AS (SELECT *, n - tp - fp - fn AS tn FROM k),
r AS (
  SELECT label,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
    CASE WHEN n > 0 THEN (tp + fn) / n END AS prevalence,
    CASE WHEN n > 0 THEN tp / n END AS detection_rate,
    CASE WHEN n > 0 THEN (tp + fp) / n END AS detection_prevalence
  FROM k2
)
SELECT *, (sensitivity + specificity) / 2 AS balanced_accuracy FROM r
