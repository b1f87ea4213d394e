SELECT feed, time_bucket(INTERVAL 6 SECOND, instant, TIMESTAMP '1970-01-01') AS window_start,
       id, arrival, instant AS created_at, full_text,
       count(*) OVER (PARTITION BY feed, window_start) AS candidates
FROM fetches WHERE instant IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, window_start ORDER BY instant DESC, id DESC, arrival DESC) = 1
