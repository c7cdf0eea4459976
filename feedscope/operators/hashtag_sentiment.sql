WITH src AS (
  SELECT row_number() OVER () AS rid, hashtag, text FROM (
    SELECT DISTINCT rid0, hashtag, text FROM (
      SELECT rid0, text, lower(replace(h.text, 'İ', 'i̇')) AS hashtag FROM (
        SELECT row_number() OVER () AS rid0, text, unnest(entities.hashtags) AS h FROM posts))
    WHERE hashtag IS NOT NULL)),
toks AS (
  SELECT rid, regexp_extract_all(lower(regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '', 'g')),
                                 '[a-z]+(''[a-z]+)?') AS t
  FROM src),
pos AS (SELECT rid, t, unnest(range(1, len(t) + 1)) AS i FROM toks WHERE len(t) > 0),
hits AS (
  SELECT pos.rid,
         CAST(l.weight AS BIGINT)
           * CASE WHEN pos.i >= 2 AND m1.role = 'intensifier' THEN 3 ELSE 2 END
           * CASE WHEN (pos.i >= 2 AND m1.role = 'negator') OR (pos.i >= 3 AND m2.role = 'negator')
                  THEN -1 ELSE 2 END AS s
  FROM pos
  JOIN lexicon l ON l.word = pos.t[pos.i]
  LEFT JOIN modifiers m1 ON pos.i >= 2 AND m1.word = pos.t[pos.i - 1]
  LEFT JOIN modifiers m2 ON pos.i >= 3 AND m2.word = pos.t[pos.i - 2]),
score AS (SELECT rid, count(*) AS hits, CAST(sum(s) AS BIGINT) AS score FROM hits GROUP BY rid),
labelled AS (
  SELECT src.*, coalesce(score.hits, 0) AS hits, coalesce(score.score, 0) AS score,
         CASE WHEN coalesce(score.score, 0) < 0 THEN 'negative'
              WHEN coalesce(score.score, 0) > 0 THEN 'positive' ELSE 'neutral' END AS sentiment
  FROM src LEFT JOIN score USING (rid))
SELECT hashtag, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive
FROM labelled GROUP BY hashtag
