-- New comments per article and hour, first versions arriving within 6 hours.
WITH counted AS (
  SELECT * FROM comments
  WHERE update_ts = create_ts AND received_ts <= create_ts + INTERVAL 6 HOURS
  QUALIFY row_number() OVER (PARTITION BY comment_id) = 1)
SELECT article_id, date_trunc('hour', create_ts) AS window_start, count(*) AS n FROM counted GROUP BY ALL
