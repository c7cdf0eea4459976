SELECT retweeted_status."user".screen_name AS screen_name,
       CAST(sum(retweeted_status.retweet_count) AS BIGINT) AS repost_total
FROM posts WHERE retweeted_status."user".screen_name IS NOT NULL
GROUP BY 1 ORDER BY repost_total DESC NULLS LAST, screen_name LIMIT 20
