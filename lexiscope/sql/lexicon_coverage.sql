WITH {{current_posts}}, {{post_tokens}},
lw AS (SELECT DISTINCT word FROM word_weights WHERE word IS NOT NULL),
lp AS (SELECT DISTINCT word FROM word_polarity WHERE word IS NOT NULL AND category IS NOT NULL),
le AS (SELECT DISTINCT word FROM word_emotions WHERE word IS NOT NULL AND category IN ('positive', 'negative')),
f AS (
  SELECT k.post_id, k.word,
    k.word IN (SELECT word FROM lw) AS iw, k.word IN (SELECT word FROM lp) AS ip, k.word IN (SELECT word FROM le) AS ie
  FROM kept k
),
t AS (SELECT count(*) AS n FROM f)
SELECT 'weighted' AS lexicon, count(*) FILTER (WHERE iw) AS matched_tokens,
  count(DISTINCT word) FILTER (WHERE iw) AS matched_words, count(DISTINCT post_id) FILTER (WHERE iw) AS matched_posts,
  CASE WHEN (SELECT n FROM t) > 0 THEN count(*) FILTER (WHERE iw) / (SELECT n FROM t) END AS token_share FROM f
UNION ALL
SELECT 'polarity', count(*) FILTER (WHERE ip), count(DISTINCT word) FILTER (WHERE ip),
  count(DISTINCT post_id) FILTER (WHERE ip),
  CASE WHEN (SELECT n FROM t) > 0 THEN count(*) FILTER (WHERE ip) / (SELECT n FROM t) END FROM f
UNION ALL
SELECT 'emotion', count(*) FILTER (WHERE ie), count(DISTINCT word) FILTER (WHERE ie),
  count(DISTINCT post_id) FILTER (WHERE ie),
  CASE WHEN (SELECT n FROM t) > 0 THEN count(*) FILTER (WHERE ie) / (SELECT n FROM t) END FROM f
