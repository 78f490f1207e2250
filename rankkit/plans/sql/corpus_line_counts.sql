-- Accepted and refused corpus lines.
WITH f AS (
  SELECT len(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9))) AS n
  FROM corpus_lines)
SELECT count(*) FILTER (WHERE n >= 2) AS n_docs, count(*) FILTER (WHERE n < 2) AS n_rejected FROM f
