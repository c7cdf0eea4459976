WITH o AS (
  SELECT retweeted_status.id AS oid, retweeted_status."user".screen_name AS screen_name,
         max(retweeted_status.retweet_count) AS m
  FROM posts WHERE retweeted_status.id IS NOT NULL AND retweeted_status."user".screen_name IS NOT NULL
  GROUP BY 1, 2)
SELECT screen_name, CAST(sum(m) AS BIGINT) AS repost_total FROM o
GROUP BY 1 ORDER BY repost_total DESC NULLS LAST, screen_name LIMIT 20
