-- One-row summary of the current comment corpus.
WITH cur AS (
  SELECT comment_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT comment_id, unnest(t) AS term FROM cur),
cf AS (SELECT term, count(*) AS cf FROM occ WHERE term NOT IN (SELECT term FROM stop) GROUP BY term)
SELECT (SELECT count(*) FROM cur) AS n_docs,
       (SELECT count(*) FROM cur WHERE len(t) = 0) AS n_empty_docs,
       (SELECT coalesce(sum(len(t)), 0) FROM cur) AS n_tokens,
       (SELECT coalesce(sum(cf), 0) FROM cf) AS n_content_tokens,
       (SELECT count(*) FROM cf) AS n_terms,
       (SELECT count(*) FROM cf WHERE cf = 1) AS n_singletons
