SELECT date, keyword, count(*) AS posts, count(DISTINCT user_name) AS people,
       count(DISTINCT user_name) FILTER (date = first_date) AS new_people,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM (SELECT *, min(date) OVER (PARTITION BY keyword, user_name) AS first_date FROM dated_mentions)
GROUP BY 1, 2
