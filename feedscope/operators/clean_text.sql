SELECT id, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS clean_text FROM posts
