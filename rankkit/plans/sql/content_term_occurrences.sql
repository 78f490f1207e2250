-- Term occurrences of current comments without stop words, positions kept.
WITH cur AS (
  SELECT comment_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (
  SELECT comment_id, CAST(pos - 1 AS INTEGER) AS pos, t[pos] AS term
  FROM cur, range(1, len(t) + 1) r(pos))
SELECT * FROM occ WHERE term NOT IN (SELECT term FROM stop)
