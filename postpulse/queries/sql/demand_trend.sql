WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM facts WHERE date <> DATE '2022-12-28'
),
totals AS (SELECT date, keyword, count(*) AS n FROM dated_mentions GROUP BY 1, 2),
sums AS (
    SELECT c.date, k.keyword,
           coalesce(sum(n) FILTER (t.date = c.date), 0)::BIGINT AS total,
           coalesce(sum(n) FILTER (t.date > c.date - 7), 0)::BIGINT AS total_7d,
           coalesce(sum(n), 0)::BIGINT AS running_total,
           sum(n) FILTER (t.date BETWEEN c.date - 13 AND c.date - 7) AS week_before
    FROM calendar c JOIN keywords k ON true
    LEFT JOIN totals t ON t.keyword = k.keyword AND t.date <= c.date
    GROUP BY 1, 2
)
SELECT date, keyword, total, total_7d, running_total, total_7d / week_before AS week_change FROM sums
