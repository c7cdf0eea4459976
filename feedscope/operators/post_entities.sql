SELECT id AS post_id,
       list_transform(entities.hashtags, lambda x: x.text) AS hashtags,
       list_transform(entities.user_mentions, lambda x: x.name) AS mention_names,
       list_transform(entities.urls, lambda x: x.url) AS urls
FROM posts
