-- New comments that arrived within 6 hours, grouped into visits with breaks of at most 30 minutes.
WITH counted AS (
  SELECT * FROM comments
  WHERE update_ts = create_ts AND received_ts <= create_ts + INTERVAL 6 HOURS
  QUALIFY row_number() OVER (PARTITION BY comment_id, update_ts) = 1),
s AS (SELECT *, coalesce(create_ts > lag(create_ts) OVER w + INTERVAL 30 MINUTES, false) AS starts
      FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY create_ts)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY create_ts ROWS UNBOUNDED PRECEDING) AS visit
      FROM s)
SELECT user_id, min(create_ts) AS visit_start, max(create_ts) AS visit_end, count(*) AS n_comments,
       count(DISTINCT article_id) AS n_articles
FROM v GROUP BY user_id, visit
