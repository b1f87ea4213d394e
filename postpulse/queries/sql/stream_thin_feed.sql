SELECT feed, time_bucket(INTERVAL 6 SECOND, fetched_at, TIMESTAMP '1970-01-01') AS window_start,
       id, arrival, full_text, count(*) OVER (PARTITION BY feed, window_start) AS candidates
FROM fetches
QUALIFY row_number() OVER (PARTITION BY feed, window_start ORDER BY id DESC, arrival DESC) = 1
