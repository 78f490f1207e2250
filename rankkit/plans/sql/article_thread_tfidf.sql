-- TF-IDF with each article's current comments as one document.
WITH cur AS (
  SELECT article_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT article_id, unnest(t) AS term FROM cur),
tf AS (SELECT article_id, term, count(*) AS tf FROM occ
       WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT article_id) AS n_docs FROM cur)
SELECT tf.article_id, tf.term, tf.tf, df.df, tf.tf * ln(CAST(n.n_docs AS DOUBLE) / df.df) AS weight
FROM tf JOIN df USING (term), n
