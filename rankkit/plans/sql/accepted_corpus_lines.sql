-- Corpus lines with at least two TAB-separated fields after stripping.
WITH f AS (
  SELECT string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
  FROM corpus_lines)
SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
FROM f WHERE len(f) >= 2
