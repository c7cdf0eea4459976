WITH times AS (SELECT DISTINCT received_at AT TIME ZONE 'UTC' AS t FROM raw_posts WHERE received_at IS NOT NULL),
steps AS (SELECT t AS gap_start, lead(t) OVER (ORDER BY t) AS gap_end FROM times)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM steps WHERE gap_end - gap_start >= INTERVAL 30 MINUTE
