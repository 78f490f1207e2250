-- Corpus lines with fewer than two TAB-separated fields after stripping.
SELECT line FROM corpus_lines
WHERE len(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9))) < 2
