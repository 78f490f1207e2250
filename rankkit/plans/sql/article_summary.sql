-- One row per article: comment activity, link rank and top comment term.
WITH RECURSIVE l AS (
  SELECT DISTINCT regexp_replace(src_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src,
                  regexp_replace(dst_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst
  FROM page_links WHERE src_url IS NOT NULL AND dst_url IS NOT NULL),
edges AS (SELECT * FROM l WHERE src <> '' AND dst <> ''),
nodes AS (SELECT src AS url FROM edges UNION SELECT dst FROM edges),
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
shares AS (
  SELECT e.src, e.dst, 1.0 / any_value(deg.d) AS share, 1 AS real
  FROM edges e JOIN deg USING (src) GROUP BY e.src, e.dst
  UNION ALL
  SELECT url, url, 0.0, 0 FROM nodes),
r(round, url, rank, go) AS (
  SELECT 0, url, 1.0::DOUBLE, true FROM nodes
  UNION ALL
  SELECT round, url, new_rank, max(abs(new_rank - old)) OVER () >= 0.1 FROM (
    SELECT r.round + 1 AS round, sh.dst AS url,
           0.15 + 0.85 * sum(r.rank * sh.share) AS new_rank,
           sum(CASE WHEN sh.real = 0 THEN r.rank END) AS old
    FROM r JOIN shares sh ON sh.src = r.url
    WHERE r.go AND r.round < 100
    GROUP BY r.round, sh.dst)),
last AS (SELECT max(round) AS n FROM r)
, ranking AS (SELECT r.url, r.rank, row_number() OVER (ORDER BY round(r.rank, 9) DESC, r.url) AS position,
       CAST(last.n AS INTEGER) AS iterations, NOT r.go AS converged
FROM r JOIN last ON r.round = last.n),
arts AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id) = 1),
latest AS (SELECT * FROM comments
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
activity AS (SELECT article_id, count(*) AS n_comments, count(*) FILTER (WHERE editors_selection) AS n_picks,
                    sum(coalesce(recommendations, 0)) AS total_recommendations,
                    count(DISTINCT user_id) AS n_users
             FROM latest GROUP BY article_id),
tcur AS (
  SELECT article_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT article_id, unnest(t) AS term FROM tcur),
tf AS (SELECT article_id, term, count(*) AS tf FROM occ
       WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT article_id) AS n_docs FROM tcur),
article_weights AS (SELECT tf.article_id, tf.term, tf.tf * ln(CAST(n.n_docs AS DOUBLE) / df.df) AS weight
                    FROM tf JOIN df USING (term), n),
top AS (SELECT article_id, term AS top_term FROM (
          SELECT article_id, term, row_number() OVER (PARTITION BY article_id ORDER BY round(weight, 9) DESC, term) AS k
          FROM article_weights) WHERE k = 1)
SELECT a.article_id, coalesce(v.n_comments, 0) AS n_comments, coalesce(v.n_picks, 0) AS n_picks,
       CAST(coalesce(v.total_recommendations, 0) AS BIGINT) AS total_recommendations,
       coalesce(v.n_users, 0) AS n_users, k.rank, t.top_term
FROM arts a LEFT JOIN activity v USING (article_id)
LEFT JOIN ranking k ON k.url = regexp_replace(a.web_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
LEFT JOIN top t USING (article_id)
