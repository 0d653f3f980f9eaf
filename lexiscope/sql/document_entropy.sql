WITH {{current_posts}}, {{post_tokens}}, {{post_counts}}
SELECT c.post_id, -sum((c.n / t.total) * log2(c.n / t.total)) + 0.0 AS entropy
FROM counts c JOIN post_totals t ON c.post_id = t.post_id
GROUP BY c.post_id
