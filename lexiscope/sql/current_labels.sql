WITH {{gold}}
SELECT post_id, task, label, labeled_at, n_annotations FROM gold
