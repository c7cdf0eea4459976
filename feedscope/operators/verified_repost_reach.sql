SELECT retweeted_status."user".verified AS verified, count(*) AS reposts,
       count(DISTINCT retweeted_status.id) AS originals, count(DISTINCT "user".id) AS reposters
FROM posts WHERE retweeted_status."user".verified IS NOT NULL GROUP BY 1
