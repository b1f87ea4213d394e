WITH seen AS (
    SELECT *, (user_name, location) IS DISTINCT FROM lag((user_name, location)) OVER in_order AS changed
    FROM fetches WHERE author IS NOT NULL AND user_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY author ORDER BY fetched_at, arrival)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY author ORDER BY fetched_at, arrival) AS version
    FROM seen
)
SELECT author AS user_id, version, user_name, location, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY author ORDER BY version) AS valid_to,
       count(*) AS fetches,
       last(followers_count ORDER BY fetched_at, arrival) FILTER (followers_count IS NOT NULL) AS followers
FROM numbered
GROUP BY author, version, user_name, location
