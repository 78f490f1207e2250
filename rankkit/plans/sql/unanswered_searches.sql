-- Logged searches without results, with the reason.
WITH cur AS (
  SELECT regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
vocab AS (SELECT DISTINCT unnest(t) AS term FROM cur),
q AS (
  SELECT query_id, regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+') AS t
  FROM search_queries
  QUALIFY row_number() OVER (PARTITION BY query_id) = 1),
qt AS (SELECT query_id, unnest(t) AS term FROM q),
s AS (SELECT q.query_id, len(q.t) AS n_terms,
             (SELECT count(*) FROM qt WHERE qt.query_id = q.query_id
                AND qt.term NOT IN (SELECT term FROM stop)) AS n_content,
             (SELECT count(*) FROM qt WHERE qt.query_id = q.query_id
                AND qt.term NOT IN (SELECT term FROM stop)
                AND qt.term IN (SELECT term FROM vocab)) AS n_matched
      FROM q)
SELECT query_id, CASE WHEN n_terms = 0 THEN 'empty'
                      WHEN n_content = 0 THEN 'stop_words_only'
                      ELSE 'no_match' END AS reason
FROM s WHERE n_matched = 0
