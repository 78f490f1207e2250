-- Comments in the day before and the day after a link to an article was first seen.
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
             crawl_ts FROM h),
links AS (
SELECT regexp_replace(s, '/$', '') AS src_url, regexp_replace(d, '/$', '') AS dst_url,
       min(crawl_ts) AS first_seen, count(*) AS n_seen
FROM l GROUP BY 1, 2),
u AS (SELECT DISTINCT article_id, regexp_replace(regexp_replace(regexp_replace(web_url,
        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[?#].*$', '', 's'), '^(?i)http://', 'https://') AS u,
        regexp_extract(u, '^(.*?://[^/]*)', 1) AS host
      FROM articles WHERE regexp_replace(web_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''),
pages AS (SELECT article_id, regexp_replace(lower(host) || substr(u, length(host) + 1), '/$', '') AS dst_url FROM u),
cur AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1)
SELECT l.src_url, l.dst_url, p.article_id, l.first_seen,
       count(*) FILTER (WHERE c.create_ts < l.first_seen) AS n_before,
       count(*) FILTER (WHERE c.create_ts >= l.first_seen) AS n_after
FROM links l JOIN pages p USING (dst_url)
LEFT JOIN cur c ON c.article_id = p.article_id AND c.create_ts >= l.first_seen - INTERVAL 24 HOURS
               AND c.create_ts < l.first_seen + INTERVAL 24 HOURS
GROUP BY ALL
