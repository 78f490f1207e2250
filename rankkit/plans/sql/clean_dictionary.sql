-- Dictionary words stripped at both ends, with their length in code points.
SELECT word, CAST(length(word) AS INTEGER) AS length FROM (
  SELECT DISTINCT regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM dictionary)
WHERE word <> ''
