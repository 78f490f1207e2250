-- Current comments whose bodies match another's up to case and white space.
WITH cur AS (
  SELECT comment_id,
         trim(regexp_replace(lower(comment_body), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS body
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
g AS (SELECT body, min(comment_id) AS group_id, count(*) AS n_copies FROM cur
      WHERE body IS NOT NULL AND body <> '' GROUP BY body HAVING count(*) > 1)
SELECT comment_id, group_id, n_copies FROM cur JOIN g USING (body)
