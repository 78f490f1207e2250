-- One row per comment: the version with the greatest update_ts.
SELECT * FROM comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1
