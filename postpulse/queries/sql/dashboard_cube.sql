WITH timed AS (
    SELECT keyword, isodow(date)::INT AS weekday, hour(local_time)::INT AS hour, user_name
    FROM dated_mentions
    UNION ALL
    SELECT NULL, isodow(date)::INT, hour(local_time)::INT, user_name FROM facts
    WHERE date <> DATE '2022-12-28' AND regexp_matches(lower(tweet), 'saham|reksadana|sukuk')
)
SELECT keyword, weekday, hour, count(*) AS posts, count(DISTINCT user_name) AS people
FROM timed GROUP BY keyword, CUBE (weekday, hour)
