wc AS (SELECT post_id, label, word, count(*) AS n FROM labelled_kept GROUP BY post_id, label, word),
wt AS (SELECT post_id, label, sum(n) AS total FROM wc GROUP BY post_id, label),
wn AS (SELECT label, count(*) AS n_docs FROM wt GROUP BY label),
wf AS (SELECT label, word, count(*) AS df FROM wc GROUP BY label, word),
within AS (
  SELECT wc.post_id, wc.label, wc.word, wc.n, wc.n / wt.total AS tf, ln(wn.n_docs / wf.df) AS idf,
    (wc.n / wt.total) * ln(wn.n_docs / wf.df) AS tf_idf
  FROM wc JOIN wt ON wc.post_id = wt.post_id
  JOIN wn ON wc.label = wn.label
  JOIN wf ON wc.label = wf.label AND wc.word = wf.word
)
