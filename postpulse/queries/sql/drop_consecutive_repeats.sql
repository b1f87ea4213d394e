WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY arrival)
              - row_number() OVER (PARTITION BY feed, id ORDER BY arrival) AS run
    FROM fetches
)
SELECT min(arrival) AS arrival, feed, id, arg_min(fetched_at, arrival) AS fetched_at,
       max(arrival) AS last_arrival, count(*) AS fetches
FROM numbered GROUP BY feed, id, run
