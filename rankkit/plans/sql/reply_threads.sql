-- Reply threads, walked down from the comments without a parent. Comments that
-- this never reaches hang on a circle of parents.
WITH RECURSIVE cur AS (
  SELECT comment_id AS id, parent_id FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY update_ts DESC) = 1),
c AS (SELECT a.id, b.id AS parent FROM cur a LEFT JOIN cur b ON a.parent_id = b.id AND a.parent_id <> 0),
walk AS (
  SELECT id, id AS root, 0 AS depth, [id] AS path FROM c WHERE parent IS NULL
  UNION ALL
  SELECT c.id, w.root, w.depth + 1, list_append(w.path, c.id) FROM c JOIN walk w ON c.parent = w.id),
below AS (SELECT anc, count(*) - 1 AS n FROM (SELECT unnest(path) AS anc FROM walk) GROUP BY anc),
kids AS (SELECT parent, count(*) AS n FROM c WHERE parent IS NOT NULL GROUP BY parent)
SELECT c.id AS comment_id, w.root AS root_id, w.depth, coalesce(k.n, 0) AS n_replies, b.n AS n_below
FROM c LEFT JOIN walk w ON w.id = c.id LEFT JOIN below b ON b.anc = c.id LEFT JOIN kids k ON k.parent = c.id
