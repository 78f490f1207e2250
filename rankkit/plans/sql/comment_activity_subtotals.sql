-- Comment activity by section, comment type and month, with all subtotals.
WITH cur AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
arts AS (SELECT DISTINCT article_id,
                nullif(lower(regexp_replace(section_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '') AS section
         FROM articles),
c AS (SELECT section, comment_type, CAST(date_trunc('month', create_ts) AS DATE) AS month, editors_selection, user_id
      FROM cur LEFT JOIN arts USING (article_id))
SELECT grouping(section) = 0 AS by_section, grouping(comment_type) = 0 AS by_type, grouping(month) = 0 AS by_month,
       section, comment_type, month, count(*) AS n_comments,
       count(*) FILTER (WHERE editors_selection) AS n_picks, count(DISTINCT user_id) AS n_users
FROM c GROUP BY CUBE (section, comment_type, month)
