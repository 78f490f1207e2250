-- The ten heaviest comment terms of each news section.
WITH cur AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
arts AS (SELECT article_id, lower(regexp_replace(section_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS section
         FROM articles QUALIFY row_number() OVER (PARTITION BY article_id) = 1),
docs AS (SELECT a.section, regexp_extract_all(lower(coalesce(c.comment_body, '')), '[\p{L}\p{N}]+') AS t
         FROM cur c JOIN arts a USING (article_id) WHERE a.section IS NOT NULL AND a.section <> ''),
occ AS (SELECT section, unnest(t) AS term FROM docs),
tf AS (SELECT section, term, count(*) AS tf FROM occ WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT section) AS n FROM docs),
w AS (SELECT tf.section, tf.term, tf.tf * ln(CAST(n.n AS DOUBLE) / df.df) AS weight FROM tf JOIN df USING (term), n),
r AS (SELECT *, row_number() OVER (PARTITION BY section ORDER BY weight DESC, term) AS rank FROM w)
SELECT section, CAST(rank AS INTEGER) AS rank, term, weight FROM r WHERE rank <= 10
