WITH timed AS (
    SELECT local_date, id_str, make_timestamp(epoch_us(landed_at)) AS written,
           written >= local_date + INTERVAL 17 HOUR AS is_late
    FROM lake_records
),
per_record AS (
    SELECT local_date, max(written) AS written, count(*) FILTER (is_late) AS late,
           count(*) FILTER (NOT is_late) AS timely
    FROM timed GROUP BY local_date, id_str
)
SELECT local_date, count(*) AS records, count(*) FILTER (timely = 0) AS missed,
       count(*) FILTER (timely > 0 AND late > 0) AS overwritten_late,
       max(written) AS last_landed_at, sum(late) > 0 AS needs_backfill
FROM per_record GROUP BY 1
