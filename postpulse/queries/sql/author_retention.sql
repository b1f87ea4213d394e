WITH active AS (
    SELECT keyword, user_name, date_trunc('week', date)::DATE AS week,
           min(week) OVER (PARTITION BY keyword, user_name) AS cohort_week
    FROM mentions WHERE date IS NOT NULL AND user_name IS NOT NULL
),
cohorts AS (SELECT keyword, cohort_week, count(DISTINCT user_name) AS size FROM active GROUP BY 1, 2)
SELECT keyword, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT user_name) AS people, size AS cohort_people,
       count(DISTINCT user_name) / size AS retention
FROM active JOIN cohorts USING (keyword, cohort_week) GROUP BY 1, 2, 3, size
