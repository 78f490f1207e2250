-- Every term occurrence of every current comment, stop words kept.
WITH cur AS (
  SELECT comment_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1)
SELECT comment_id, CAST(pos - 1 AS INTEGER) AS pos, t[pos] AS term
FROM cur, range(1, len(t) + 1) r(pos)
