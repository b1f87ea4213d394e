SELECT arrival,
       CASE WHEN clock IS NULL THEN 'bad' WHEN instant IS NULL THEN 'other_offset' ELSE 'ok' END AS status,
       instant AS created_utc, clock_date AS lake_date,
       CAST(instant + INTERVAL 7 HOUR AS DATE) AS mart_date, hour(instant + INTERVAL 7 HOUR) AS mart_hour
FROM fetches
