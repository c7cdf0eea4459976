SELECT id AS post_id, retweeted_status.id AS original_id, retweeted_status.retweet_count AS retweet_count,
       retweeted_status."user".id AS user_id, retweeted_status."user".screen_name AS screen_name,
       retweeted_status."user".name AS name, retweeted_status."user".geo_enabled AS geo_enabled,
       retweeted_status."user".profile_use_background_image AS profile_use_background_image
FROM posts
