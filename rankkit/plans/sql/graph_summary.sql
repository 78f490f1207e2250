-- One-row summary of the adjacency-line graph.
WITH s AS (
  SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM rank_lines),
adj AS (
  SELECT CAST(f[1] AS BIGINT) AS page_id, CAST(f[2] AS DOUBLE) AS rank,
         list_transform(f[3:], lambda x: CAST(x AS BIGINT)) AS links
  FROM (SELECT regexp_split_to_array(s, '[ \t]+') AS f FROM s WHERE s <> '')),
edges AS (SELECT page_id AS src, unnest(links) AS dst FROM adj),
nodes AS (SELECT page_id FROM adj UNION SELECT dst FROM edges),
pairs AS (SELECT src, dst, count(*) AS m FROM edges GROUP BY ALL)
SELECT (SELECT count(*) FROM s WHERE s <> '') AS n_lines,
       (SELECT count(*) FROM nodes) AS n_pages,
       (SELECT count(*) FROM edges) AS n_links,
       (SELECT count(*) FROM nodes WHERE page_id NOT IN (SELECT src FROM edges)) AS n_dangling,
       (SELECT count(*) FROM nodes WHERE page_id NOT IN (SELECT dst FROM edges)) AS n_no_inlinks,
       (SELECT coalesce(sum(m - 1), 0) FROM pairs) AS n_repeated_links,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_links,
       (SELECT count(*) FROM nodes WHERE page_id NOT IN (SELECT page_id FROM adj)) AS n_target_only,
       (SELECT count(*) FROM (SELECT page_id FROM adj GROUP BY page_id HAVING count(*) > 1)) AS n_multi_line
