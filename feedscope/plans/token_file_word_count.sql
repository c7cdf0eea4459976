WITH w AS (SELECT unnest(string_split(value, ' ')) AS word FROM token_lines)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
