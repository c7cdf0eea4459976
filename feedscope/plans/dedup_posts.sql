WITH r AS (
  SELECT id, "user".id AS user_id, "user".followers_count AS followers_count,
         retweeted_status.retweet_count AS retweet_count, text,
         row_number() OVER (PARTITION BY id ORDER BY "user".followers_count DESC NULLS LAST,
                                                   retweeted_status.retweet_count DESC NULLS LAST,
                                                   "user".id DESC NULLS LAST, text DESC NULLS LAST) AS rn
  FROM posts)
SELECT id, user_id, followers_count, retweet_count, text FROM r WHERE rn = 1
