-- Crawled link rows without a usable source or target url, with the first reason.
SELECT src_url, dst_url, anchor_text, crawl_ts, reason FROM (
  SELECT *, CASE
      WHEN src_url IS NULL THEN 'null_src'
      WHEN regexp_replace(src_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank_src'
      WHEN dst_url IS NULL THEN 'null_dst'
      WHEN regexp_replace(dst_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank_dst'
    END AS reason
  FROM page_links)
WHERE reason IS NOT NULL
