-- Distinct non-stop terms of each logged search, with their first position.
WITH q AS (
  SELECT query_id, regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+') AS t
  FROM search_queries
  QUALIFY row_number() OVER (PARTITION BY query_id) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT query_id, pos - 1 AS pos, t[pos] AS term FROM q, range(1, len(t) + 1) r(pos))
SELECT query_id, term, CAST(min(pos) AS INTEGER) AS first_pos FROM occ
WHERE term NOT IN (SELECT term FROM stop)
GROUP BY query_id, term
