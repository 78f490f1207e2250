-- Stop words stripped of U+0000..U+0020 at both ends and lower-cased.
SELECT DISTINCT term FROM (
  SELECT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words)
WHERE term <> ''
