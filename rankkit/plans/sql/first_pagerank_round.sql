-- One damped round from the starting ranks (sum of line ranks, else 1.0).
WITH s AS (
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
inflow AS (SELECT e.dst AS page_id, sum(st.rank / deg.d) AS s FROM edges e
           JOIN deg ON deg.src = e.src JOIN start st ON st.page_id = e.src GROUP BY e.dst)
SELECT st.page_id, st.rank AS prev_rank, 0.15 + 0.85 * coalesce(i.s, 0.0) AS rank
FROM start st LEFT JOIN inflow i USING (page_id)
