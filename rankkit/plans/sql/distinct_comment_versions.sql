-- Every (comment_id, update_ts) version once, all columns as stored.
SELECT * FROM comments
QUALIFY row_number() OVER (PARTITION BY comment_id, update_ts) = 1
