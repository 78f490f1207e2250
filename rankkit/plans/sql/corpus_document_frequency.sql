-- Distinct corpus document ids holding each non-stop term.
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
occ AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM docs)
SELECT term, count(DISTINCT doc_id) AS df FROM occ WHERE term NOT IN (SELECT term FROM stop) GROUP BY term
