-- Crawled links with normalized urls, one row per distinct link.
WITH s AS (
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
             crawl_ts FROM h)
SELECT regexp_replace(s, '/$', '') AS src_url, regexp_replace(d, '/$', '') AS dst_url,
       min(crawl_ts) AS first_seen, count(*) AS n_seen
FROM l GROUP BY 1, 2
