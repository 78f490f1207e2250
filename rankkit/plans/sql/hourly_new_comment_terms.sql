-- Non-stop term occurrences per hour of writing, first versions arriving within 6 hours.
WITH counted AS (
  SELECT * FROM comments
  WHERE update_ts = create_ts AND received_ts <= create_ts + INTERVAL 6 HOURS
  QUALIFY row_number() OVER (PARTITION BY comment_id) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT date_trunc('hour', create_ts) AS window_start,
               unnest(regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+')) AS term
        FROM counted)
SELECT window_start, term, count(*) AS n FROM occ WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL
