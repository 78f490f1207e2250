-- Current comments as corpus lines: id, TAB, body with TAB/CR/LF as spaces.
WITH cur AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1)
SELECT comment_id, CAST(comment_id AS VARCHAR) || chr(9) ||
       translate(coalesce(comment_body, ''), chr(9) || chr(13) || chr(10), '   ') AS line
FROM cur
