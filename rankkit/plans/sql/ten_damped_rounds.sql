-- Ranks after exactly ten damped rounds from the starting ranks.
WITH RECURSIVE s AS (
  SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM rank_lines),
adj AS (
  SELECT CAST(f[1] AS BIGINT) AS page_id, CAST(f[2] AS DOUBLE) AS rank,
         list_transform(f[3:], lambda x: CAST(x AS BIGINT)) AS links
  FROM (SELECT regexp_split_to_array(s, '[ \t]+') AS f FROM s WHERE s <> '')),
edges AS (SELECT page_id AS src, unnest(links) AS dst FROM adj),
nodes AS (SELECT page_id FROM adj UNION SELECT dst FROM edges),
start AS (SELECT n.page_id, coalesce(s.rank, 1.0) AS rank FROM nodes n
          LEFT JOIN (SELECT page_id, sum(rank) AS rank FROM adj GROUP BY page_id) s USING (page_id)),
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
shares AS (
  SELECT e.src, e.dst, count(*) / any_value(deg.d) AS share, 1.0 AS real
  FROM edges e JOIN deg USING (src) GROUP BY e.src, e.dst
  UNION ALL
  SELECT page_id, page_id, 0.0, 0.0 FROM nodes),
r(round, page_id, rank) AS (
  SELECT 0, page_id, CAST(rank AS DOUBLE) FROM start
  UNION ALL
  SELECT r.round + 1, sh.dst, 0.15 + 0.85 * sum(r.rank * sh.share)
  FROM r JOIN shares sh ON sh.src = r.page_id
  WHERE r.round < 10
  GROUP BY r.round, sh.dst)
SELECT page_id, rank FROM r WHERE round = 10
