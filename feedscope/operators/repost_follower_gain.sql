WITH dated AS (
  SELECT *, CASE WHEN length(created_at) = 30 AND substr(created_at, 4, 1) = ' ' AND substr(created_at, 20, 7) = ' +0000 '
                 THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts
  FROM posts),
shown AS (
  SELECT "user".id AS account, "user".followers_count AS followers, ts FROM dated
  UNION ALL SELECT retweeted_status."user".id, retweeted_status."user".followers_count, ts FROM dated),
snapshots AS (
  SELECT account, ts, max(followers) AS followers FROM shown
  WHERE account IS NOT NULL AND followers IS NOT NULL AND ts IS NOT NULL GROUP BY account, ts),
originals AS (
  SELECT retweeted_status.id AS original_id, max(retweeted_status."user".id) AS author_id, min(ts) AS first_ts
  FROM dated WHERE retweeted_status.id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
both_times AS (
  SELECT o.*, o.first_ts + INTERVAL 24 HOUR AS last_ts FROM originals o)
SELECT original_id, author_id, first_ts, b.followers AS followers_before, a.followers AS followers_after, a.followers - b.followers AS gain
FROM both_times o
ASOF LEFT JOIN snapshots b ON o.author_id = b.account AND o.first_ts >= b.ts
ASOF LEFT JOIN snapshots a ON o.author_id = a.account AND o.last_ts >= a.ts
