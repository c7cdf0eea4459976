SELECT sha256('change me:' || id) AS post_key, sha256('change me:' || "user".id) AS author_key,
       sha256('change me:' || retweeted_status.id) AS original_key, sha256('change me:' || retweeted_status."user".id) AS original_author_key,
       list_transform(entities.user_mentions, lambda m: sha256('change me:' || m.id)) AS mention_keys,
       created_at, lang, regexp_replace(text, '@[A-Za-z0-9_]+', '@user', 'g') AS text
FROM posts
