WITH stale AS (
    SELECT DISTINCT local_date FROM lake_records
    WHERE make_timestamp(epoch_us(landed_at)) > TIMESTAMP '2023-02-07 18:00:00'
)
SELECT date AS local_date, id, created_at, user_name, tweet, language
FROM facts ANTI JOIN stale ON date = local_date
UNION ALL
SELECT local_date, id, instant, user_name, tweet, lang
FROM records SEMI JOIN stale USING (local_date) WHERE curated AND clock_date = local_date
