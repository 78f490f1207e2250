-- Per article: current comments and their lengths in terms.
WITH cur AS (
  SELECT article_id, len(regexp_extract_all(lower(coalesce(comment_body, '')), '[\p{L}\p{N}]+')) AS n
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1)
SELECT article_id, count(*) AS n_comments, avg(n) AS avg_terms, max(n) AS max_terms,
       count(*) FILTER (WHERE n = 0) AS n_empty
FROM cur GROUP BY article_id
