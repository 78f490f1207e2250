-- Each day's twenty terms used by the most new comments.
WITH counted AS (
  SELECT * FROM comments
  WHERE update_ts = create_ts AND received_ts <= create_ts + INTERVAL 6 HOURS
  QUALIFY row_number() OVER (PARTITION BY comment_id) = 1),
stop AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM stop_words),
occ AS (SELECT DISTINCT comment_id, CAST(create_ts AS DATE) AS day,
               unnest(regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+')) AS term
        FROM counted),
c AS (SELECT day, term, count(*) AS n_comments FROM occ WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_comments DESC, term) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, term, n_comments FROM r WHERE rank <= 20
