-- TF-IDF weights with the quotient n_docs / df truncated to an integer.
WITH cur AS (
  SELECT comment_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT comment_id, unnest(t) AS term FROM cur),
tf AS (
  SELECT comment_id AS doc_id, term, count(*) AS tf FROM occ
  WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n_docs FROM cur)
SELECT tf.doc_id, tf.term, tf.tf, d.df, tf.tf * ln(CAST(n.n_docs // d.df AS DOUBLE)) AS weight
FROM tf JOIN df d USING (term), n
