-- Ten best current comments per logged search: summed TF-IDF weight of the
-- query's distinct non-stop terms, rounded to 5 decimals, ties by doc_id.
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
n AS (SELECT count(*) AS n_docs FROM cur),
idx AS (SELECT tf.doc_id, tf.term, tf.tf * ln(CAST(n.n_docs AS DOUBLE) / d.df) AS weight
        FROM tf JOIN df d USING (term), n),
q AS (
  SELECT query_id, regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+') AS t
  FROM search_queries
  QUALIFY row_number() OVER (PARTITION BY query_id) = 1),
qt AS (SELECT DISTINCT query_id, unnest(t) AS term FROM q),
qs AS (SELECT * FROM qt WHERE term NOT IN (SELECT term FROM stop)),
hits AS (SELECT query_id, doc_id, round(sum(weight), 5) AS score
         FROM qs JOIN idx USING (term) GROUP BY query_id, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS position
           FROM hits)
SELECT query_id, CAST(position AS INTEGER) AS position, doc_id, score FROM ranked WHERE position <= 10
