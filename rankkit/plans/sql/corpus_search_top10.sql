-- Ten best corpus documents per logged search, from the corpus files' weights.
WITH f AS (
  SELECT string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
  FROM corpus_lines),
docs AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM f WHERE len(f) >= 2),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM docs),
tf AS (SELECT doc_id, term, count(*) AS tf FROM occ WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n_docs FROM docs),
idx AS (SELECT tf.doc_id, tf.term, tf.tf * ln(CAST(n.n_docs AS DOUBLE) / df.df) AS weight
        FROM tf JOIN df USING (term), n),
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
