-- One row per link entry of the adjacency lines.
WITH s AS (
  SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM rank_lines),
adj AS (
  SELECT CAST(f[1] AS BIGINT) AS page_id, CAST(f[2] AS DOUBLE) AS rank,
         list_transform(f[3:], lambda x: CAST(x AS BIGINT)) AS links
  FROM (SELECT regexp_split_to_array(s, '[ \t]+') AS f FROM s WHERE s <> '')),
edges AS (SELECT page_id AS src, unnest(links) AS dst FROM adj),
nodes AS (SELECT page_id FROM adj UNION SELECT dst FROM edges)
SELECT src, dst FROM edges
