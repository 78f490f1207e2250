-- Each article with the rank and position of its stripped web_url.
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
arts AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id) = 1)
SELECT a.article_id, a.web_url, k.rank, k.position
FROM arts a LEFT JOIN ranking k
  ON k.url = regexp_replace(a.web_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
