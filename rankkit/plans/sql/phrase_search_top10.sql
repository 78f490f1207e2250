-- Ten comments per search of several words: those that hold it as a phrase first,
-- then those with the shortest stretch that holds all of its words.
WITH cur AS (
  SELECT comment_id AS doc_id, regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+') AS t
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
q AS (
  SELECT query_id, regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+') AS t
  FROM search_queries
  QUALIFY row_number() OVER (PARTITION BY query_id) = 1),
qt AS (SELECT DISTINCT query_id, term FROM (SELECT query_id, unnest(t) AS term FROM q)
       WHERE term NOT IN (SELECT term FROM stop)),
qn AS (SELECT query_id, count(*) AS n FROM qt GROUP BY query_id HAVING count(*) > 1),
occ AS (SELECT doc_id, unnest(t) AS term, generate_subscripts(t, 1) AS pos FROM cur),
tf AS (SELECT doc_id, term, count(*) AS tf FROM occ GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
hits AS (
  SELECT query_id, doc_id, round(sum(tf * ln(CAST((SELECT count(*) FROM cur) AS DOUBLE) / df)), 5) AS score
  FROM qt JOIN qn USING (query_id) JOIN tf USING (term) JOIN df USING (term)
  GROUP BY query_id, doc_id, n HAVING count(*) = n),
p AS (SELECT query_id, doc_id, term, pos FROM hits JOIN qt USING (query_id) JOIN occ USING (doc_id, term)),
nxt AS (SELECT a.query_id, a.doc_id, a.pos, b.term, min(b.pos) AS stop
        FROM p a JOIN p b ON a.query_id = b.query_id AND a.doc_id = b.doc_id AND b.pos >= a.pos GROUP BY ALL),
spans AS (SELECT query_id, doc_id, max(stop) - pos + 1 AS span FROM nxt JOIN qn USING (query_id)
          GROUP BY query_id, doc_id, pos, n HAVING count(*) = n),
best AS (SELECT query_id, doc_id, min(span) AS span FROM spans GROUP BY ALL),
rated AS (
  SELECT query_id, doc_id, span, score,
         contains(' ' || array_to_string(cur.t, ' ') || ' ', ' ' || array_to_string(q.t, ' ') || ' ') AS is_phrase
  FROM best JOIN hits USING (query_id, doc_id) JOIN cur USING (doc_id) JOIN q USING (query_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY is_phrase DESC, span, score DESC, doc_id) AS position
      FROM rated)
SELECT query_id, CAST(position AS INTEGER) AS position, doc_id, is_phrase, CAST(span AS INTEGER) AS span, score
FROM r WHERE position <= 10
