-- Damped ranking over distinct links between normalized urls, best first.
WITH RECURSIVE s AS (
  SELECT regexp_replace(src_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
         regexp_replace(dst_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d, crawl_ts
  FROM page_links),
c AS (SELECT regexp_replace(s, '[?#].*$', '', 's') AS s, regexp_replace(d, '[?#].*$', '', 's') AS d, crawl_ts
      FROM s WHERE s IS NOT NULL AND s <> '' AND d IS NOT NULL AND d <> ''),
h AS (SELECT regexp_replace(s, '^(?i)http://', 'https://') AS s,
             regexp_replace(d, '^(?i)http://', 'https://') AS d, crawl_ts FROM c),
l AS (SELECT CASE WHEN regexp_extract(s, '^(.*?://[^/]*)', 1) = '' THEN s
                  ELSE lower(regexp_extract(s, '^(.*?://[^/]*)', 1)) || substr(s, length(regexp_extract(s, '^(.*?://[^/]*)', 1)) + 1) END AS s,
             CASE WHEN regexp_extract(d, '^(.*?://[^/]*)', 1) = '' THEN d
                  ELSE lower(regexp_extract(d, '^(.*?://[^/]*)', 1)) || substr(d, length(regexp_extract(d, '^(.*?://[^/]*)', 1)) + 1) END AS d,
             crawl_ts FROM h),
cleaned AS (SELECT regexp_replace(s, '/$', '') AS src_url, regexp_replace(d, '/$', '') AS dst_url,
       min(crawl_ts) AS first_seen, count(*) AS n_seen
FROM l GROUP BY 1, 2),
edges AS (SELECT src_url AS src, dst_url AS dst FROM cleaned),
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
SELECT r.url, r.rank, row_number() OVER (ORDER BY round(r.rank, 9) DESC, r.url) AS position,
       CAST(last.n AS INTEGER) AS iterations, NOT r.go AS converged
FROM r JOIN last ON r.round = last.n
