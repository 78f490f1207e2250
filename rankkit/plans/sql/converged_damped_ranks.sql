-- Ranks iterated until every page moves by less than 0.1 (at most 100 rounds),
-- with each page's sorted links, the rounds run and whether the last one passed.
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
  SELECT e.src, e.dst, count(*) / any_value(deg.d) AS share, 1 AS real
  FROM edges e JOIN deg USING (src) GROUP BY e.src, e.dst
  UNION ALL
  SELECT page_id, page_id, 0.0, 0 FROM nodes),
r(round, page_id, rank, go) AS (
  SELECT 0, page_id, CAST(rank AS DOUBLE), true FROM start
  UNION ALL
  SELECT round, page_id, new_rank, max(abs(new_rank - old)) OVER () >= 0.1 FROM (
    SELECT r.round + 1 AS round, sh.dst AS page_id,
           0.15 + 0.85 * sum(r.rank * sh.share) AS new_rank,
           sum(CASE WHEN sh.real = 0 THEN r.rank END) AS old
    FROM r JOIN shares sh ON sh.src = r.page_id
    WHERE r.go AND r.round < 100
    GROUP BY r.round, sh.dst)),
last AS (SELECT max(round) AS n FROM r),
lists AS (SELECT src AS page_id, list_sort(list(dst)) AS links FROM edges GROUP BY src)
SELECT r.page_id, r.rank, coalesce(l.links, CAST([] AS BIGINT[])) AS links,
       CAST(last.n AS INTEGER) AS iterations, NOT r.go AS converged
FROM r JOIN last ON r.round = last.n LEFT JOIN lists l USING (page_id)
