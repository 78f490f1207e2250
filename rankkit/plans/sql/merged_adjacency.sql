-- One adjacency row per page: summed starting rank and sorted links.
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
lists AS (SELECT src AS page_id, list_sort(list(dst)) AS links FROM edges GROUP BY src)
SELECT st.page_id, st.rank, coalesce(l.links, CAST([] AS BIGINT[])) AS links
FROM start st LEFT JOIN lists l USING (page_id)
