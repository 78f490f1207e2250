-- Ten best comments per logged search, from the comments as they stood when it was asked.
WITH q AS (
  SELECT query_id, asked_ts, regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+') AS t
  FROM search_queries
  QUALIFY row_number() OVER (PARTITION BY query_id) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
qt AS (SELECT DISTINCT query_id, term FROM (SELECT query_id, unnest(t) AS term FROM q)
       WHERE term NOT IN (SELECT term FROM stop)),
corpus AS (
  SELECT q.query_id, c.comment_id AS doc_id, c.update_ts FROM q JOIN comments c ON c.received_ts <= q.asked_ts
  QUALIFY row_number() OVER (PARTITION BY q.query_id, c.comment_id ORDER BY c.update_ts DESC) = 1),
n AS (SELECT query_id, count(*) AS n_docs FROM corpus GROUP BY query_id),
versions AS (
  SELECT comment_id AS doc_id, update_ts, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments QUALIFY row_number() OVER (PARTITION BY comment_id, update_ts) = 1),
tf AS (SELECT doc_id, update_ts, term, count(*) AS tf
       FROM (SELECT doc_id, update_ts, unnest(t) AS term FROM versions) GROUP BY ALL),
hits AS (SELECT query_id, doc_id, update_ts, term, tf, count(*) OVER (PARTITION BY query_id, term) AS df
         FROM qt JOIN tf USING (term) JOIN corpus USING (query_id, doc_id, update_ts)),
scored AS (SELECT query_id, doc_id, update_ts, round(sum(tf * ln(CAST(n_docs AS DOUBLE) / df)), 5) AS score
           FROM hits JOIN n USING (query_id) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS position FROM scored)
SELECT query_id, CAST(position AS INTEGER) AS position, doc_id, score, update_ts FROM r WHERE position <= 10
