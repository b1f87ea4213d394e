WITH batched AS (
    SELECT feed, arrival, id, regexp_matches(lower(full_text), 'saham|reksadana|sukuk') AS matches,
           CAST(1 + 8 * (row_number() OVER (ORDER BY arrival) - 1) // count(*) OVER () AS INTEGER) AS batch,
           arrival IN (SELECT arrival FROM published) AS sent
    FROM raw_posts
)
SELECT batch, feed, count(*) AS fetched, max(arrival) AS last_arrival,
       count(*) FILTER (sent) AS published, count(*) FILTER (matches AND NOT sent) AS skipped,
       last_value(arg_max(id, arrival) FILTER (sent) IGNORE NULLS)
           OVER (PARTITION BY feed ORDER BY batch) AS last_id
FROM batched
GROUP BY batch, feed
