SELECT local_date, id_str, arrival, make_timestamp(epoch_us(landed_at)) AS landed_at, payload,
       count(*) OVER (PARTITION BY local_date, id_str) AS writes
FROM lake_records
QUALIFY row_number() OVER (PARTITION BY local_date, id_str ORDER BY arrival DESC) = 1
