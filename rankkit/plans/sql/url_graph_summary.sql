-- One-row summary of the crawled url link graph and the rows it dropped.
WITH s AS (
  SELECT src_url IS NULL OR regexp_replace(src_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
         OR dst_url IS NULL OR regexp_replace(dst_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AS bad,
         regexp_replace(src_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src,
         regexp_replace(dst_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst
  FROM page_links),
edges AS (SELECT DISTINCT src, dst FROM s WHERE NOT bad),
nodes AS (SELECT src AS url FROM edges UNION SELECT dst FROM edges)
SELECT (SELECT count(*) FROM page_links) AS n_rows,
       (SELECT count(*) FROM s WHERE bad) AS n_dropped,
       (SELECT count(*) FROM edges) AS n_links,
       (SELECT count(*) FROM nodes) AS n_urls,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_links,
       (SELECT count(*) FROM nodes WHERE url NOT IN (SELECT src FROM edges)) AS n_dangling,
       (SELECT count(*) FROM nodes WHERE url NOT IN (SELECT dst FROM edges)) AS n_no_inlinks
