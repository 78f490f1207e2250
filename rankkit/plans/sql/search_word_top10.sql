-- Ten current comments weighting the word 'veltrano' most, ties by comment_id.
WITH cur AS (
  SELECT comment_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT comment_id, unnest(t) AS term FROM cur),
tf AS (
  SELECT comment_id, term, count(*) AS tf FROM occ
  WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n_docs FROM cur),
hits AS (SELECT comment_id, round(tf.tf * ln(CAST(n.n_docs AS DOUBLE) / d.df), 5) AS score
         FROM tf JOIN df d USING (term), n WHERE term = 'veltrano'),
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, comment_id) AS position FROM hits)
SELECT CAST(position AS INTEGER) AS position, comment_id, score FROM ranked WHERE position <= 10
