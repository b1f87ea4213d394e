WITH stored AS (
    SELECT 'lake' AS store, local_date AS date, id_str AS key FROM lake_records
    UNION ALL SELECT 'facts', date, id::VARCHAR FROM facts
    UNION ALL SELECT 'index', CAST(created_at + INTERVAL 7 HOUR AS DATE), id::VARCHAR FROM indexed
),
grid AS (SELECT unnest(['lake', 'facts', 'index']) AS store, date FROM (SELECT DISTINCT date FROM stored))
SELECT g.store, g.date, count(s.store) AS row_count, count(DISTINCT key) AS posts,
       count(s.store) - count(key) AS without_id, count(key) - count(DISTINCT key) AS surplus
FROM grid g LEFT JOIN stored s ON g.store = s.store AND g.date IS NOT DISTINCT FROM s.date
GROUP BY 1, 2
