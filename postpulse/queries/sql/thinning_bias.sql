WITH polled AS (
    SELECT *, row_number() OVER (
                  PARTITION BY time_bucket(INTERVAL 6 SECOND, instant, TIMESTAMP '1970-01-01')
                  ORDER BY instant DESC, id DESC) = 1 AS is_seen
    FROM posts WHERE instant IS NOT NULL AND id IN (SELECT id FROM post_mentions)
)
SELECT hour(instant + INTERVAL 7 HOUR) AS hour, keyword, count(*) AS posts,
       count(*) FILTER (is_seen) AS seen, count(*) FILTER (is_seen) / count(*) AS seen_share
FROM polled JOIN keywords ON contains(lower(full_text), keyword) GROUP BY 1, 2
