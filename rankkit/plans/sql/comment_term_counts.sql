-- Occurrences of each non-stop term in each current comment.
WITH cur AS (
  SELECT comment_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT comment_id, unnest(t) AS term FROM cur)
SELECT comment_id, term, count(*) AS tf FROM occ
WHERE term NOT IN (SELECT term FROM stop)
GROUP BY ALL
