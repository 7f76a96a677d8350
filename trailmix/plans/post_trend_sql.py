"""Reference SQL (DuckDB dialect) for the post trend jobs, over the raw tables."""

from trailmix.plans.post_sql import DISTINCT_POSTS, LEXICON_INGEST, POST_POLARITY, POST_TOKENS

TRENDING_HASHTAGS = rf"""
WITH tags AS (
  SELECT DISTINCT post_id, country, CAST(floor(epoch_ms / 86400000) AS BIGINT) AS d,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '#([\p{{L}}\p{{M}}\p{{N}}_]+)', 1)) AS tag
  FROM ({DISTINCT_POSTS})),
daily AS (SELECT country, d, tag, count(*) AS n_posts FROM tags GROUP BY ALL),
surges AS (SELECT a.country, a.d, a.tag, a.n_posts, CAST(coalesce(sum(b.n_posts), 0) AS BIGINT) AS n_before
           FROM daily a LEFT JOIN daily b ON a.country = b.country AND a.tag = b.tag AND b.d BETWEEN a.d - 7 AND a.d - 1 GROUP BY ALL)
SELECT country, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(row_number() OVER (PARTITION BY country, d ORDER BY 7 * n_posts - n_before DESC, tag) AS INTEGER) AS tag_rank,
       tag, n_posts, n_before, 7 * n_posts - n_before AS surge
FROM surges WHERE 7 * n_posts > n_before QUALIFY tag_rank <= 10
"""

LEXICON_CANDIDATES = f"""
WITH p AS (SELECT t.post_id, t.tokens, s.polarity FROM ({POST_TOKENS}) t JOIN ({POST_POLARITY}) s USING (post_id)
           JOIN ({DISTINCT_POSTS}) d USING (post_id) WHERE d.lang = 'en' AND s.polarity <> 0),
total AS (SELECT count(*) FILTER (polarity = 1) AS p, count(*) FILTER (polarity = -1) AS n FROM p),
w AS (SELECT word, count(*) FILTER (polarity = 1) AS n_pos, count(*) FILTER (polarity = -1) AS n_neg
      FROM (SELECT DISTINCT post_id, polarity, unnest(tokens) AS word FROM p) GROUP BY word)
SELECT word, n_pos, n_neg, ln((n_pos + 0.5) / (p - n_pos + 0.5)) - ln((n_neg + 0.5) / (n - n_neg + 0.5)) AS log_odds,
       log_odds / sqrt(1 / (n_pos + 0.5) + 1 / (p - n_pos + 0.5) + 1 / (n_neg + 0.5) + 1 / (n - n_neg + 0.5)) AS z_score
FROM w, total WHERE word NOT IN (SELECT word FROM ({LEXICON_INGEST}))
"""
